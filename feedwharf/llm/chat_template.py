r"""Chat template formatting and parsing. A conversation is a sequence of turns, for example::

    ### user: What does #\#\# mean?</turn>
    ### assistant: It starts a heading.</turn>

A backslash escapes the next character. One is inserted before every backslash and inside every delimiter in a role or
text, so ``###`` and ``</turn>`` appear in a formatted conversation only as turn delimiters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|#(?<=##)|/(?<=</)(?=turn>)", r"\\$0")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_role_header(role: Column) -> Column:
    """Build the role header that precedes a turn's text."""
    return F.concat(
        F.lit(TURN_START),
        F.replace(escape_text(role), F.lit(ROLE_END), F.lit(":\\ ")),
        F.lit(ROLE_END),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the exact original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return F.struct(
            unescape_text(parts[0]).alias("role"), unescape_text(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Concatenate and unescape the text in ``spans``, whose ``start`` and ``end`` are zero-based code point offsets."""
    span_texts = F.transform(
        spans,
        lambda span: F.substr(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return unescape_text(F.array_join(span_texts, ""))
