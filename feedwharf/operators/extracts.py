"""Operators for extract tables: full extracts stored as string columns, identified by the date in ``input_file_name``.

An extract table has the source columns, starting with the key, followed by ``input_file_name`` and ``delivered_at``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.functions.quoting import quote_identifier, quote_identifiers
from feedwharf.functions.readings import parse_column
from feedwharf.operators.ordered import get_last_row_per_group

# The source column that increases with every update to a row.
ROW_VERSION = "ts"

# The top-k sketch must track six times as many keys as it reports to find every key with at least 0.1% of the rows.
REPORTED_KEYS, TRACKED_KEYS = 1000, 6000

# Up to this ratio of duplicates to retained rows, shuffling the duplicates is cheaper than reshuffling the result.
LOW_DUPLICATE_RATIO = 0.25


class DuplicateKeyStats(NamedTuple):
    """The top hot keys (more than two rows per extract), and whether duplicates are rare among the other keys."""

    frequent_keys: list[int]
    otherwise_rare: bool


def source_columns(table: DataFrame) -> list[str]:
    """Return the columns that came from the source system."""
    return table.columns[: table.columns.index("input_file_name")]


def filter_dated_rows(table: DataFrame) -> DataFrame:
    """Keep the rows that belong to an extract, i.e. those whose file name starts with a valid date."""
    return table.filter(keys.has_date_prefix("input_file_name"))


def with_file_date(table: DataFrame) -> DataFrame:
    """Filter to dated rows and add their extract date as ``ingest_ds``."""
    return filter_dated_rows(table).withColumn(
        "ingest_ds", keys.extract_file_date("input_file_name")
    )


def list_extract_dates(table: DataFrame) -> list[str]:
    """Return the extract dates, oldest first. Safe to collect, as there is at most one per calendar day."""
    return sorted(
        row.ingest_ds
        for row in with_file_date(table).select("ingest_ds").distinct().collect()
    )


def list_dates_by_arrival(table: DataFrame) -> list[str]:
    """Return the extract dates in delivery order."""
    arrivals = (
        with_file_date(table)
        .groupBy("ingest_ds")
        .agg(F.min("delivered_at").alias("arrival"))
    )
    return [day for _, day in sorted(arrivals.select("arrival", "ingest_ds").collect())]


def is_from_day(day: str) -> Column:
    """Return a predicate for one day's extract that can be pushed down to skip Parquet row groups."""
    return F.col("input_file_name").startswith(day)


def get_extract(table: DataFrame, day: str) -> DataFrame:
    return table.filter(is_from_day(day))


def get_first_and_last_extracts(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest and latest extracts by file date. Both are empty if the table has no extracts."""
    days = list_extract_dates(table)
    if not days:
        return filter_dated_rows(table), filter_dated_rows(table)
    return get_extract(table, days[0]), get_extract(table, days[-1])


def newest_extract(table: DataFrame) -> DataFrame:
    return get_first_and_last_extracts(table)[1]


def with_row_key(table: DataFrame) -> DataFrame:
    """Add ``row_key``, the first column parsed as a bigint, so that padded and unpadded keys match."""
    return table.withColumn("row_key", parse_column(table.columns[0], "bigint"))


def select_versioned_rows(
    table: DataFrame,
    required_cols: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``row_key``, the source columns used to rank versions, and ``keep``, dropping rows with a null key.

    Ties on the row version are broken by the source columns from left to right. Columns after the last of
    ``required_cols`` cannot affect the required values, so they are pruned from the scan.
    """
    columns = source_columns(table)
    if required_cols is not None:
        columns = columns[: 1 + max(columns.index(name) for name in required_cols)]
    ranking_cols = quote_identifiers(dict.fromkeys([ROW_VERSION, *columns]))
    return (
        with_row_key(table)
        .filter(F.col("row_key").isNotNull())
        .select("row_key", *ranking_cols, *keep)
    )


def estimate_duplicate_keys(table: DataFrame) -> DuplicateKeyStats:
    """Estimate key duplication within extracts using fixed-size sketches. Only affects the shuffle strategy."""
    day = keys.extract_file_date("input_file_name")
    # Map-side aggregation can only remove duplicates within a partition.
    group_hash = F.xxhash64("row_key", day, F.spark_partition_id())
    keyed = with_row_key(table).select(
        "row_key", day.alias("day"), group_hash.alias("group")
    )
    num_rows, num_days, num_groups, top_keys = keyed.agg(
        F.count("row_key"),
        F.approx_count_distinct("day"),
        F.approx_count_distinct("group"),
        F.expr(f"approx_top_k(row_key, {REPORTED_KEYS}, {TRACKED_KEYS})"),
    ).first()
    hot_keys = {
        key: count
        for key, count in top_keys
        if key is not None and count > 2 * num_days
    }
    return DuplicateKeyStats(
        list(hot_keys),
        num_rows - sum(hot_keys.values()) <= (1 + LOW_DUPLICATE_RATIO) * num_groups,
    )


def get_latest_records(
    table: DataFrame,
    required_cols: Sequence[str] | None = None,
    within: Sequence[str] = (),
    repeats: DuplicateKeyStats | None = None,
) -> DataFrame:
    """Return the record with the highest row version for each combination of ``row_key`` and ``within``.

    If ``repeats`` shows that map-side aggregation would remove few rows, the data is repartitioned by ``row_key``
    alone. A downstream window partitioned by that key then needs no second shuffle.
    """
    df = select_versioned_rows(table, required_cols, within)
    group_by = ["row_key", *within]
    if repeats and repeats.otherwise_rare:
        df = _shuffle_by_key(
            _deduplicate_hot_keys(df, group_by, repeats.frequent_keys), table.columns[0]
        )
    return get_last_row_per_group(df, group_by, [ROW_VERSION])


def get_current_snapshot(
    table: DataFrame, required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return the current state of the source table: the latest record per key in the newest extract."""
    return get_latest_records(newest_extract(table), required_cols)


def _deduplicate_hot_keys(
    df: DataFrame, group_by: Sequence[str], hot_keys: Sequence[int]
) -> DataFrame:
    """Keep only the latest records for ``hot_keys`` to avoid skew. Rows with other keys are unchanged."""
    if not hot_keys:
        return df
    is_hot_key = F.col("row_key").isin(*hot_keys)
    return df.filter(~is_hot_key).unionByName(
        get_last_row_per_group(df.filter(is_hot_key), group_by, [ROW_VERSION])
    )


def _shuffle_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition by ``row_key``. The raw key is needed to break ties, but is only shuffled when non-canonical."""
    raw_key = F.col(quote_identifier(key_col))
    canonical_key = F.col("row_key").cast("string")
    shuffled = df.withColumn(key_col, F.nullif(raw_key, canonical_key)).repartition(
        "row_key"
    )
    return shuffled.withColumn(key_col, F.coalesce(raw_key, canonical_key))
