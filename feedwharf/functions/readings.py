"""Parse text exported by source systems into typed values, and serialize typed rows.

Surrounding spaces are ignored and invalid values become null. Casts are guarded by a regex because Spark's own
casts accept more formats (``1e3``, ``2024-7``, ``NaN``) and incur the cost of an exception on each failure.

The rules are built as SQL strings because one load applies them to hundreds of columns. Building that many ``Column``
trees, with one JVM call per node, would take longer than loading a small delivery.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwharf.functions.quoting import (
    quote_identifier,
    quote_identifiers,
    quote_literal,
)

# Accepted input formats for each type.
INTEGER = r"[+-]?[0-9]++"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
TRUE = r"(?i:-1|1|true|t|yes|y)"
FALSE = r"(?i:0|false|f|no|n)"
ISO_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
US_TIME = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}"
US_TIME_FORMAT = "M/d/yyyy H:mm"

INTEGER_TYPES = {
    "tinyint",
    "byte",
    "smallint",
    "short",
    "int",
    "integer",
    "bigint",
    "long",
}
NUMBER_TYPES = {"decimal", "dec", "numeric", "float", "real", "double"}
TIME_TYPES = {"timestamp", "timestamp_ltz", "timestamp_ntz", "date"}


def parse_column(name: str, type_name: str, time_format: str | None = None) -> Column:
    """Parse the string column ``name`` as a Spark type. ``time_format`` overrides the built-in timestamp formats."""
    return F.expr(build_parse_sql(quote_identifier(name), type_name, time_format))


def build_parse_sql(expr: str, type_name: str, time_format: str | None = None) -> str:
    """Build the SQL equivalent of ``parse_column`` for a SQL expression, for use in wide projections."""
    base_type = re.match(r"\s*(\w*)", type_name.lower())[1]
    if base_type == "string":
        return expr
    if base_type in INTEGER_TYPES:
        return f"CASE WHEN {_build_full_match_sql(expr, INTEGER)} THEN try_cast({expr} AS {type_name}) END"
    if base_type in NUMBER_TYPES:
        return f"CASE WHEN {_build_full_match_sql(expr, NUMBER)} THEN try_cast({expr} AS {type_name}) END"
    if base_type == "boolean":
        return f"CASE WHEN {_build_full_match_sql(expr, FALSE)} THEN false WHEN {_build_full_match_sql(expr, TRUE)} THEN true END"
    if base_type in TIME_TYPES:
        return f"CAST({_build_timestamp_sql(expr, time_format)} AS {type_name})"
    return f"try_cast({expr} AS {type_name})"


def row_text(columns: Iterable[str]) -> Column:
    """Join column values with ``|``, writing nulls as empty strings, so rows from any table share one format."""
    values = ", ".join(f"CAST({name} AS string)" for name in quote_identifiers(columns))
    return F.expr(f"array_join(array({values}), '|', '')")


def _build_timestamp_sql(expr: str, time_format: str | None) -> str:
    if time_format:
        return f"try_to_timestamp(trim({expr}), {quote_literal(time_format)})"
    return (
        f"CASE WHEN {_build_full_match_sql(expr, ISO_TIME)} THEN try_cast({expr} AS timestamp) "
        f"WHEN {_build_full_match_sql(expr, US_TIME)} THEN try_to_timestamp(trim({expr}), {quote_literal(US_TIME_FORMAT)}) END"
    )


def _build_full_match_sql(expr: str, pattern: str) -> str:
    anchored_pattern = quote_literal(rf"^ *+{pattern} *+\z")
    return f"{expr} RLIKE {anchored_pattern}"
