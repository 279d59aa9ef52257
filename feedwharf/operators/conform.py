"""Add lineage columns to raw string data and conform it to a target schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import SchemaError
from feedwharf.functions import keys
from feedwharf.functions.columns import timestamp_lit
from feedwharf.functions.quoting import quote_identifier, quote_literal
from feedwharf.functions.readings import build_parse_sql
from feedwharf.run import Run

# Names and types of the trailing columns in every target table.
LINEAGE_COLUMNS = {
    "input_file_name": "string",
    "job_id": "string",
    "creation_datetime": "timestamp",
    "ingest_ds": "string",
    "ingest_ts": "string",
    "business_date": "string",
    "source": "string",
}


class TargetColumn(NamedTuple):
    """A column of a target table. Set ``time_format`` for sources with a custom date or timestamp format."""

    name: str
    type_name: str
    time_format: str | None = None


def with_lineage(df: DataFrame, run: Run) -> DataFrame:
    """Add the run id, run time and file date lineage columns. Expects ``input_file_name`` and ``source`` in ``df``."""
    return df.withColumns(
        {
            "job_id": F.lit(run.run_id),
            "creation_datetime": timestamp_lit(run.clock),
            "ingest_ds": keys.extract_file_date("input_file_name"),
            "ingest_ts": F.lit(run.time_of_day),
            "business_date": keys.format_iso_date("input_file_name"),
        }
    )


def conform_to_schema(
    df: DataFrame, target_schema: Sequence[Sequence[str]], strict: bool = False
) -> DataFrame:
    """Select, order and cast columns to match ``target_schema``, given as ``TargetColumn`` or (name, type) entries.

    A value that cannot be cast becomes null, or fails the job if ``strict``. A missing column always raises an error.
    """
    source_types = {name.lower(): type_name for name, type_name in df.dtypes}
    columns = [TargetColumn(*entry) for entry in target_schema]
    missing = [
        column.name for column in columns if column.name.lower() not in source_types
    ]
    if missing:
        raise SchemaError(f"The input lacks the target columns {missing}")
    return df.selectExpr(
        *(
            _build_cast_sql(column, source_types[column.name.lower()], strict)
            for column in columns
        )
    )


def _build_cast_sql(column: TargetColumn, source_type: str, strict: bool) -> str:
    name = quote_identifier(column.name)
    if source_type == "string":
        cast_sql = build_parse_sql(name, column.type_name, column.time_format)
    else:
        cast_sql = f"try_cast({name} AS {column.type_name})"
    if strict:
        error_prefix = quote_literal(f"{column.name} is no {column.type_name}: ")
        error_sql = f"raise_error(concat({error_prefix}, CAST({name} AS string)))"
        cast_sql = (
            f"CASE WHEN {name} IS NOT NULL THEN coalesce({cast_sql}, {error_sql}) END"
        )
    return f"{cast_sql} AS {name}"
