"""Quote identifiers and literals from configuration for use in Spark SQL."""

import re
from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column, table or database name that may contain any character, including dots."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def quote_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. ``${`` is escaped to prevent Spark's variable substitution."""
    return "'" + re.sub(r"['\\]|(?<=\$)\{", r"\\\g<0>", text) + "'"
