"""Preserve the history that full overwrites lose: appended extracts, change feeds, SCD Type 2 and merged tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedwharf.errors import TableWriteError
from feedwharf.functions import keys
from feedwharf.functions.columns import typed_lit
from feedwharf.functions.quoting import quote_identifiers
from feedwharf.functions.readings import parse_column
from feedwharf.operators import extracts
from feedwharf.operators.conform import conform_to_schema, with_lineage
from feedwharf.run import Run
from feedwharf.session import run_jobs_concurrently
from feedwharf.sources.keyed_table import KeyedTable
from feedwharf.sources.parquet import read_table, write_partitions
from feedwharf.sources.specs import TableSpec

log = logging.getLogger(__name__)


def conform_extracts(
    df: DataFrame, spec: TableSpec, source: str, run: Run
) -> DataFrame:
    """Add lineage to the dated rows of one source's extracts and conform them to the target schema."""
    return conform_to_schema(
        with_lineage(
            extracts.filter_dated_rows(df).withColumn("source", F.lit(source)), run
        ),
        spec.target,
    )


def append_once(
    df: DataFrame, path: str, partition_by: Sequence[str], run: Run
) -> bool:
    """Idempotently append a run's conformed rows. Return False if the table already contains the run.

    The check queries the table itself. Each file holds one run, so it reads little more than Parquet footers.
    A row count mismatch means the earlier write was incomplete or the input changed, and raises ``TableWriteError``.
    """
    existing_count = (
        read_table(df.sparkSession, path, df.schema)
        .filter(F.col("job_id") == run.run_id)
        .count()
    )
    if not existing_count:
        write_partitions(df, path, partition_by, mode="append")
        return True
    if existing_count != (incoming_count := df.count()):
        raise TableWriteError(
            f"{path} holds {existing_count} rows of {run.run_id}, which now has {incoming_count}"
        )
    log.info("%s already holds %s", path, run.run_id)
    return False


def build_change_feed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Diff consecutive extracts by file date, returning ``ingest_ds``, ``row_key``, ``change``, ``old`` and ``new``.

    ``old`` and ``new`` hold typed values, so a difference in formatting or row version alone is not a change.
    """

    def build_event(
        extract_no: Column, change: Column, old: Column, new: Column
    ) -> Column:
        return F.struct(
            extract_no.alias("extract_no"),
            change.alias("change"),
            old.alias("old"),
            new.alias("new"),
        )

    extract_dates = typed_lit(extracts.list_extract_dates(df), "array<string>")
    extract_index = F.col("extract_no")
    old = F.col("old")
    new = F.col("new")
    # Each row can emit an insert or update for this extract, and a delete if its key is missing from the next.
    upsert_event = build_event(
        extract_index,
        F.when(old.isNull(), "insert").when(old != new, "update"),
        old,
        new,
    )
    delete_event = build_event(
        extract_index + 1, F.when(~F.col("stays"), "delete"), new, F.lit(None)
    )
    return (
        _compare_adjacent_extracts(df, spec, extract_dates)
        .select("row_key", F.inline(F.array(upsert_event, delete_event)))
        .filter(
            F.col("change").isNotNull()
            & (extract_index > 0)
            & (extract_index < F.size(extract_dates))
        )
        .select(
            F.get(extract_dates, extract_index).alias("ingest_ds"),
            "row_key",
            "change",
            "old",
            "new",
        )
    )


def build_version_history(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and range of consecutive extracts with the same typed values.

    ``valid_to`` is the date of the first extract after the range, or null. Extracts are ordered by file date, so a
    late-arriving extract splits the versions that it falls into.
    """
    extract_dates = typed_lit(extracts.list_extract_dates(df), "array<string>")
    key_window = _key_history_window()
    extract_index = F.col("extract_no")
    new = F.col("new")
    is_start = F.col("opens")
    is_end = F.col("closes")
    matches_next = F.col("stays") & (F.lead(new).over(key_window) == new)
    flagged = _compare_adjacent_extracts(df, spec, extract_dates).withColumns(
        {"opens": ~new.eqNullSafe(F.col("old")), "closes": ~matches_next}
    )

    # Only the first and last extract of each version are kept, so a version ends on the current row or the next.
    end_index = F.when(is_end, extract_index).otherwise(
        F.lead(extract_index).over(key_window)
    )
    boundaries = flagged.filter(is_start | is_end).withColumns(
        {
            "version_no": F.count_if(is_start).over(key_window).cast("int"),
            "next_no": end_index + 1,
        }
    )
    return boundaries.filter(is_start).select(
        F.col("row_key").alias(spec.source_columns[0]),
        "version_no",
        keys.as_date(F.get(extract_dates, extract_index)).alias("valid_from"),
        keys.as_date(F.get(extract_dates, "next_no")).alias("valid_to"),
        "new.*",
    )


class MergedExtracts:
    """A keyed table holding the latest record for each key across all merged extracts, regardless of merge order.

    ``like`` is any DataFrame with the schema of the extracts.
    """

    def __init__(self, like: DataFrame, folder: str):
        self._spark = like.sparkSession
        self._keyless_path = f"{folder}/keyless"
        self._keyless_schema = extracts.with_file_date(like).schema
        # A full extract is about as large as the table, so compact often to limit the merge-on-read cost.
        schema = self._entries(like).schema
        self._table = KeyedTable(
            self._spark, f"{folder}/keyed", schema, self._combine, rewrite_every=4
        )

    def merge(self, extract: DataFrame) -> None:
        """Upsert one extract. Rows with a null key cannot be merged and are written separately."""
        rows = extracts.with_row_key(extracts.with_file_date(extract))
        null_key_rows = rows.filter(F.col("row_key").isNull()).drop("row_key")
        run_jobs_concurrently(
            self._spark,
            lambda: write_partitions(null_key_rows, self._keyless_path, ["ingest_ds"]),
            lambda: self._table.merge(self._entries(extract)),
        )

    def read(self) -> DataFrame:
        """Return the latest raw records with ``last_seen``. Keys missing from the latest extract are ``deleted``."""
        extract_dates = (
            self._table.read_uncombined()
            .select("last_seen")
            .union(self.keyless().select("ingest_ds"))
        )
        latest_date = extract_dates.agg(F.max("last_seen")).first()[0]
        return self._table.read().withColumn(
            "deleted", F.col("last_seen") < (latest_date or "")
        )

    def keyless(self) -> DataFrame:
        """Return the rows that were not merged because their key is null."""
        return read_table(self._spark, self._keyless_path, self._keyless_schema)

    @staticmethod
    def _entries(extract: DataFrame) -> DataFrame:
        rows = extracts.select_versioned_rows(
            extracts.with_file_date(extract), keep=["ingest_ds"]
        )
        return rows.withColumnRenamed("ingest_ds", "last_seen")

    @staticmethod
    def _combine(entries: DataFrame) -> DataFrame:
        order_columns = quote_identifiers(
            name for name in entries.columns if name not in ("row_key", "last_seen")
        )
        return (
            entries.groupBy("row_key")
            .agg(
                F.max(F.struct(*order_columns)).alias("winner"),
                F.max("last_seen").alias("last_seen"),
            )
            .select("row_key", "winner.*", "last_seen")
        )


def _compare_adjacent_extracts(
    df: DataFrame, spec: TableSpec, extract_dates: Column
) -> DataFrame:
    """Return each key's values in each extract (``new``) and in the immediately preceding one (``old``).

    ``stays`` is true if the key is also present in the next extract.
    """
    untracked_columns = (spec.source_columns[0], extracts.ROW_VERSION)
    values = [
        parse_column(*column).alias(column.name)
        for column in spec.data_columns
        if column.name not in untracked_columns
    ]
    date_index = (
        F.array_position(extract_dates, keys.extract_file_date("input_file_name")) - 1
    )
    indexed = extracts.filter_dated_rows(df).withColumn(
        "extract_no", date_index.cast("int")
    )
    latest_records = extracts.get_latest_records(
        indexed, within=["extract_no"], repeats=extracts.estimate_duplicate_keys(df)
    )

    extract_index = F.col("extract_no")
    key_window = _key_history_window()
    return latest_records.select(
        "row_key", extract_index, F.struct(*values).alias("new")
    ).withColumns(
        {
            "old": F.when(
                F.lag(extract_index).over(key_window) == extract_index - 1,
                F.lag("new").over(key_window),
            ),
            "stays": F.lead(extract_index)
            .over(key_window)
            .eqNullSafe(extract_index + 1),
        }
    )


def _key_history_window() -> WindowSpec:
    """Return a per-key window in extract order. After deduplication, a partition has at most one row per extract."""
    return Window.partitionBy("row_key").orderBy("extract_no")
