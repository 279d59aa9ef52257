"""Per-source reader options: delimiter, encoding, null value, header and header validation.

Readers take ``delimiter`` from each file's row and the remaining settings from its ``options`` struct, if present.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.functions import delimited
from feedwharf.functions.columns import ascii_lower
from feedwharf.operators.joins import join_lookup

READER_OPTIONS_SCHEMA = """source string, sep string, encoding string, null_value string, header boolean,
    check_header boolean"""


def with_reader_options(files_df: DataFrame, options_df: DataFrame | None) -> DataFrame:
    """Add ``delimiter`` and ``options`` by joining on ``source`` to ``options_df`` (see ``READER_OPTIONS_SCHEMA``).

    Null, empty or missing options fall back to their defaults. ``sep`` overrides any existing delimiter.
    """
    if options_df is None:
        return files_df

    def resolve_option(name: str, default: object) -> Column:
        value = F.col(f"given.{name}")
        return F.coalesce(
            F.when(value.cast("string") != "", value), F.lit(default)
        ).alias(name)

    overrides_df = options_df.select(
        "source", F.struct("sep", *delimited.DEFAULT_OPTIONS).alias("given")
    )
    delimiter = (
        F.col("delimiter")
        if "delimiter" in files_df.columns
        else delimited.DEFAULT_DELIMITER
    )
    options = F.struct(
        *(resolve_option(*option) for option in delimited.DEFAULT_OPTIONS.items())
    )
    files_df = join_lookup(files_df, overrides_df, ["source"], "left")
    return files_df.withColumns(
        {"delimiter": resolve_option("sep", delimiter), "options": options}
    ).drop("given")


def get_dialect_columns(columns: list[str]) -> list[str]:
    """Return the dialect columns present in ``columns``, in the argument order of the delimited text readers."""
    return [name for name in ("delimiter", "options") if name in columns]


def has_bad_header(expected_names: Column) -> Column:
    """Check if ``header_line``, which is read only for header validation, differs from the expected lowercase names."""
    line = F.col("header_line")
    names = delimited.fields(
        line, F.col("delimiter"), delimited.delimiter_pattern("delimiter")
    )
    return line.isNotNull() & (
        F.transform(names, lambda name: ascii_lower(name)) != expected_names
    )
