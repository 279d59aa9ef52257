"""Data quality checks on extracts that are already parsed into string columns."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwharf.functions.columns import typed_lit
from feedwharf.functions.quoting import quote_identifiers
from feedwharf.functions.readings import parse_column
from feedwharf.operators import extracts
from feedwharf.operators.joins import join_lookup
from feedwharf.operators.setops import union_all
from feedwharf.plans.file_checks import SKETCH_PRECISION
from feedwharf.scratch import materialize
from feedwharf.sources.parquet import read_table, write_partitions

# Candidate types for a string column, most specific first, keyed by the name of their count column.
CANDIDATE_TYPES = {
    "bigint_count": "bigint",
    "decimal_count": "decimal(18,5)",
    "boolean_count": "boolean",
    "timestamp_count": "timestamp",
}

KEY_SKETCH_SCHEMA = (
    "row_count bigint, sketch binary, table_name string, ingest_ds string"
)


class ForeignKey(NamedTuple):
    """A string column whose integer values should all exist in a string column of the target table."""

    table: DataFrame
    column: str
    target_table: DataFrame
    target_column: str


def infer_types(df: DataFrame, min_percent: int = 95) -> DataFrame:
    """Propose for each column the first candidate type that parses at least ``min_percent`` of its non-blank values."""
    cells = df.select(
        F.posexplode(F.array(*quote_identifiers(df.columns))).alias("index", "value")
    )
    # Most columns have low cardinality, so aggregate first to parse each distinct value only once.
    value_counts = cells.groupBy("index", "value").count()
    # Add a placeholder row per column so that the columns of an empty table still appear in the result.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").alias("index")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    type_counts = (
        count_where(parse_column("value", dtype).isNotNull()).alias(name)
        for name, dtype in CANDIDATE_TYPES.items()
    )
    counts = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("index")
        .agg(count_where(F.trim("value") != "").alias("filled_count"), *type_counts)
    )
    proposed = F.when(F.col("filled_count") == 0, "string")
    for name, type_name in CANDIDATE_TYPES.items():
        proposed = proposed.when(
            100 * F.col(name) >= min_percent * F.col("filled_count"), type_name
        )
    return counts.select(
        F.get(typed_lit(df.columns, "array<string>"), F.col("index").cast("int")).alias(
            "column_name"
        ),
        "filled_count",
        *CANDIDATE_TYPES,
        proposed.otherwise("string").alias("proposed_type"),
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Find duplicate keys in each extract and classify them as an exact ``repeat``, ``versions`` or a ``conflict``.

    Keys are counted first, so that only the few rows with duplicate keys are shuffled with all their columns.
    """
    key, *value_columns = extracts.source_columns(df)
    group_keys = ["ingest_ds", "row_key"]
    keyed = extracts.with_row_key(extracts.with_file_date(df))
    duplicate_keys = materialize(
        keyed.groupBy(group_keys).count().filter(F.col("count") > 1).select(group_keys)
    )
    variants = (
        join_lookup(keyed, duplicate_keys, group_keys, "left_semi")
        .groupBy(*group_keys, *quote_identifiers(value_columns))
        .agg(F.count("*").alias("copies"))
    )
    totals = variants.groupBy("ingest_ds", F.col("row_key").alias(key)).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("variant_count"),
        F.count_distinct(F.struct(extracts.ROW_VERSION)).alias("version_count"),
    )
    variant_count = F.col("variant_count")
    kind = F.when(variant_count == 1, "repeat").when(
        variant_count == F.col("version_count"), "versions"
    )
    return totals.filter(F.col("row_count") > 1).withColumn(
        "kind", kind.otherwise("conflict")
    )


def find_orphan_keys(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """For each named foreign key, return the values missing from its target table and their row counts.

    Both sides of all checks are unioned into one aggregation instead of joined, so hot keys are partially aggregated
    before the shuffle.
    """

    def select_keys(
        check_name: str, df: DataFrame, column: str, is_target: bool
    ) -> DataFrame:
        key = parse_column(column, "bigint").alias("missing_key")
        return df.select(
            F.lit(check_name).alias("check_name"), key, F.lit(is_target).alias("known")
        )

    source_keys = [
        select_keys(name, fk.table, fk.column, False)
        for name, fk in foreign_keys.items()
    ]
    target_keys = [
        select_keys(name, fk.target_table, fk.target_column, True)
        for name, fk in foreign_keys.items()
    ]
    return (
        union_all(source_keys + target_keys)
        .groupBy("check_name", "missing_key")
        .agg(
            F.count("missing_key").alias("row_count"), F.bool_or("known").alias("known")
        )
        .filter((F.col("row_count") > 0) & ~F.col("known"))
        .drop("known")
    )


def estimate_key_growth(df: DataFrame, table_name: str, summary_path: str) -> DataFrame:
    """Estimate the number of distinct keys per extract and cumulatively.

    A HyperLogLog sketch of a few kilobytes is stored per extract, and only extracts without one are read. The
    cumulative estimate is the union of the stored sketches, so it also covers extracts that have been deleted.
    """

    def read_summaries() -> DataFrame:
        return read_table(df.sparkSession, summary_path, KEY_SKETCH_SCHEMA).filter(
            F.col("table_name") == table_name
        )

    if summarized_days := {
        row.ingest_ds for row in read_summaries().select("ingest_ds").collect()
    }:
        new_days = (
            day for day in extracts.list_extract_dates(df) if day not in summarized_days
        )
        df = df.filter(
            reduce(operator.or_, map(extracts.is_from_day, new_days), F.lit(False))
        )
    sketches = (
        extracts.with_row_key(extracts.with_file_date(df))
        .groupBy(F.lit(table_name).alias("table_name"), "ingest_ds")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("row_key", SKETCH_PRECISION).alias("sketch"),
        )
    )
    write_partitions(sketches, summary_path, ["table_name", "ingest_ds"])

    cumulative_window = Window.partitionBy("table_name").orderBy("ingest_ds")
    return read_summaries().select(
        "ingest_ds",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("approx_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "approx_keys_so_far"
        ),
    )
