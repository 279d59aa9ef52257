"""Regex-based parsing of delimited text extracts in Spark.

Lines end in LF or CRLF, and empty lines are skipped. A field that starts with a quote extends to its closing quote
and may contain delimiters, line breaks and doubled quotes; all other quotes and all backslashes are literal text.

Regexes are used instead of Spark's CSV source because the delimiter varies by feed within a single scan, because
validation needs each record's number and actual field count, and because the CSV source can neither split a file
that may contain quoted line breaks nor preserve those line breaks.
"""

import codecs
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwharf.errors import FileReadError
from feedwharf.functions.columns import ColumnOrName

DEFAULT_DELIMITER = "|"
BYTE_ORDER_MARK = "\ufeff"

# Default reader options, excluding the delimiter. Each source can override them.
DEFAULT_OPTIONS = {
    "encoding": "UTF-8",
    "null_value": None,
    "header": True,
    "check_header": False,
}
Options = Mapping[str, Any]

# Spark limits a single value to 2 GB, so a record with more characters than this fails the job.
LONGEST_RECORD = 1 << 29

# <D> is the delimiter placeholder. Quantifiers are possessive, so matching is linear and needs no stack.
_OPENING_QUOTE = r'"(?:(?<![^\n]")|(?<=<D>"))'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
QUOTED_FIELD = rf'{_OPENING_QUOTE}{_QUOTED_TEXT}"'
QUOTED_OR_OPEN_FIELD = rf"{QUOTED_FIELD}?"
RECORD = rf'(?:[^"\r\n]++|{QUOTED_FIELD}|"|\r(?!\n))++'
FIELD = rf'(?s)((?:"{_QUOTED_TEXT}")?+.*?)<D>'


class FileStats(NamedTuple):
    """Statistics from a single pass over a file. The header is captured only if ``check_header`` is enabled."""

    record_count: int | None = None
    header_line: str | None = None


def delimiter_or_default(delimiter: Column) -> Column:
    """Return the configured delimiter, or the default if it is null or empty."""
    return F.when(delimiter != "", delimiter).otherwise(DEFAULT_DELIMITER)


def delimiter_pattern(delimiter: ColumnOrName) -> Column:
    """Escape the delimiter so it matches literally in a regular expression."""
    return F.regexp_replace(delimiter, "[^A-Za-z0-9]", r"\\$0")


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def extract_record_lines(text: ColumnOrName, pattern: Column) -> Column:
    """Split text into unparsed header and record strings. ``pattern`` comes from ``delimiter_pattern``."""
    return F.regexp_extract_all(text, _build_regex_column(RECORD, pattern), 0)


def header_line(text: ColumnOrName, pattern: Column) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return F.regexp_substr(text, _build_regex_column(RECORD, pattern))


def record_count(text: ColumnOrName, pattern: Column) -> Column:
    """Count the records, excluding the header."""
    return F.greatest(F.size(extract_record_lines(text, pattern)) - 1, F.lit(0)).cast(
        "bigint"
    )


def fields(line: Column, delimiter: Column, pattern: Column) -> Column:
    """Split a record into unquoted fields. Most records contain no quotes and only need a plain split."""

    def unquote(field: Column) -> Column:
        """Unquote a field, preserving any text after the closing quote or after an unclosed quote."""
        quoted_pattern = f'^"({_QUOTED_TEXT})"'
        unescaped = F.replace(
            F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"'),
            F.concat(unescaped, F.regexp_replace(field, quoted_pattern, "")),
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, delimiter), _build_regex_column(FIELD, pattern), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, pattern)
    )


def split_into_blocks(
    chunks: Iterable[bytes],
    delimiter: str,
    encoding: str = "UTF-8",
    name: str = "A file",
) -> Iterator[str]:
    """Decode a file's bytes into blocks of complete records, about one per chunk. The first block has the header.

    This runs inside the task that reads the file, so a file of any size can be parsed by many tasks. A single chunk
    is never split. After an opening quote, text is buffered until the quote closes or the file ends.
    """
    decoder = codecs.getincrementaldecoder(encoding)("replace")
    quoted_regex = _compile_regex(QUOTED_OR_OPEN_FIELD, delimiter)

    def iter_blocks() -> Iterator[str]:
        buffer = []
        buffer_size = 0
        scanned_size = 0
        max_chunk_size = 0
        for chunk in filter(None, map(decoder.decode, chunks)):
            # Rescan text with no record boundary only after it has doubled in size, which keeps the work linear.
            if buffer_size > 2 * scanned_size:
                text = "".join(buffer)
                end = _find_last_record_end(text, quoted_regex)
                if (scanned_size := len(text) - end) > LONGEST_RECORD:
                    raise FileReadError(
                        f"{name} has a record or an unclosed quote of over {LONGEST_RECORD} characters"
                    )
                yield text[:end]
                buffer, buffer_size = [text[end:]], scanned_size
            buffer.append(
                chunk if max_chunk_size else chunk.removeprefix(BYTE_ORDER_MARK)
            )
            buffer_size = buffer_size + len(chunk)
            max_chunk_size = max(max_chunk_size, len(chunk))
        yield from _split_after_unclosed_quote(
            "".join(buffer) + decoder.decode(b"", final=True), delimiter, max_chunk_size
        )

    return filter(_compile_regex(RECORD, delimiter).search, iter_blocks())


def iter_numbered_blocks(
    chunks: Iterable[bytes],
    name: str,
    delimiter: str,
    options: Options = DEFAULT_OPTIONS,
) -> Iterator[tuple[int, str]]:
    """Yield ``(first line number, block)`` pairs for a file. The header is line 0 and the first record is line 1."""
    line_number = int(not options["header"])
    previous_block = ""
    for block in split_into_blocks(chunks, delimiter, options["encoding"], name):
        line_number = line_number + _count_lines(previous_block, delimiter)
        previous_block = block
        yield line_number, block


def inspect_text(
    chunks: Iterable[bytes],
    name: str,
    delimiter: str,
    options: Options = DEFAULT_OPTIONS,
    count_all: bool = True,
) -> FileStats:
    """Count records in bytes a task is already reading. Unless ``count_all`` is set, stop once any are found."""
    count, header_line = -int(options["header"]), None
    for block in split_into_blocks(chunks, delimiter, options["encoding"], name):
        if count < 0 and options["check_header"]:
            header_line = _compile_regex(RECORD, delimiter).search(block)[0]
        count += _count_lines(block, delimiter)
        if count > 0 and not count_all:
            break
    return FileStats(max(count, 0), header_line)


def _count_lines(block: str, delimiter: str) -> int:
    *complete_lines, remainder = (
        _compile_regex(QUOTED_FIELD, delimiter).sub("field", block).split("\n")
    )
    return (
        len(complete_lines)
        - complete_lines.count("")
        - complete_lines.count("\r")
        + bool(remainder)
    )


def _split_after_unclosed_quote(text: str, delimiter: str, size: int) -> Iterator[str]:
    """Split a file's tail. After an unclosed quote no field can span lines, so any line break is a safe boundary."""
    start = 0
    for field_match in (
        _compile_regex(QUOTED_OR_OPEN_FIELD, delimiter).finditer(text)
        if len(text) > 2 * size
        else ()
    ):
        if field_match.end() == len(text) and field_match[0].count('"') % 2:
            while end := text.find("\n", max(start + size, field_match.start())) + 1:
                yield text[start:end]
                start = end
    yield text[start:]


def _find_last_record_end(text: str, quoted_regex: re.Pattern) -> int:
    """Return the offset after the last line break outside a quoted field, or 0 if there is none."""
    newline_index = text.rfind("\n")
    for field_match in reversed(list(quoted_regex.finditer(text))):
        if field_match.end() <= newline_index:
            break
        if field_match.start() < newline_index:
            newline_index = text.rfind("\n", 0, field_match.start())
    return newline_index + 1


def _build_regex_column(template: str, pattern: Column) -> Column:
    return F.replace(F.lit(template), F.lit("<D>"), pattern)


def _compile_regex(template: str, delimiter: str) -> re.Pattern:
    return re.compile(template.replace("<D>", re.escape(delimiter)))
