"""Parse delimited text into records.

Text is represented as *blocks*: rows with the ``text`` of complete records, the file's ``delimiter`` and the starting
line number ``first_line``. A file's header is line 0 and its records are numbered from 1. All other columns are file
metadata and are passed through to the records.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.functions import delimited
from feedwharf.functions.quoting import quote_identifier, quote_identifiers

BLOCK_COLUMNS = ("text", "delimiter", "first_line")


def files_to_blocks(files: DataFrame) -> DataFrame:
    """Convert each file, with its full text in ``content``, to a single block."""
    text = delimited.strip_byte_order_mark(F.col("content"))
    return files.withColumns(
        {"text": text, "first_line": F.lit(0).cast("bigint")}
    ).drop("content")


def split_records(blocks: DataFrame, header: bool = True) -> DataFrame:
    """Split blocks into one row per record, with its ``fields`` and its ``record_no`` within the file.

    If the blocks have reader ``options``, fields equal to ``options.null_value`` are replaced with empty strings.
    """
    return make_record_splitter(header)(blocks)


def make_record_splitter(header: bool = True) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``split_records`` transform whose column expressions are built only once."""
    delimiter = F.col("delimiter")
    pattern = F.col("_pattern")
    pattern_expr = delimited.delimiter_pattern(delimiter)
    lines = F.posexplode(delimited.extract_record_lines("text", pattern)).alias(
        "_index", "_line"
    )
    record_no = F.col("first_line") + F.col("_index") + int(not header)
    record_cols = {
        "record_no": record_no,
        "fields": delimited.fields(F.col("_line"), delimiter, pattern),
    }
    is_record = F.col("record_no") > 0
    null_value = F.col("options.null_value")
    cleaned_fields = F.transform(
        "fields", lambda field: F.when(field == null_value, "").otherwise(field)
    )

    def split_blocks(blocks: DataFrame) -> DataFrame:
        records = (
            blocks.withColumn("_pattern", pattern_expr)
            .select("*", lines)
            .withColumns(record_cols)
            .filter(is_record)
        )
        if "options" in blocks.columns:
            records = records.withColumn(
                "fields",
                F.when(null_value.isNull(), F.col("fields")).otherwise(cleaned_fields),
            )
        return records.drop(*BLOCK_COLUMNS, "options", "_pattern", "_index", "_line")

    return split_blocks


def bind_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map fields to ``columns`` by position. Empty and missing fields become null, and extra fields are dropped."""
    metadata_cols = quote_identifiers(
        name for name in records.columns if name not in ("record_no", "fields")
    )
    field_exprs = (
        f"CASE WHEN get(fields, {index}) <> '' THEN get(fields, {index}) END AS {quote_identifier(name)}"
        for index, name in enumerate(columns)
    )
    return records.selectExpr(*metadata_cols, *field_exprs)
