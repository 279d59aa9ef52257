"""Data quality checks on staged text files.

A single query plan checks all tables: each record is an array of fields, and its schema is looked up in a map literal.
Each job takes the text ``blocks`` of routed files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.functions import delimited
from feedwharf.functions.columns import ascii_lower, typed_lit
from feedwharf.functions.readings import build_parse_sql
from feedwharf.operators.conform import with_lineage
from feedwharf.operators.fan_out import fan_out
from feedwharf.operators.records import BLOCK_COLUMNS, split_records
from feedwharf.run import Lake, Run
from feedwharf.scratch import materialize
from feedwharf.session import session_settings
from feedwharf.sources.parquet import small_write_tasks
from feedwharf.sources.reports import read_report, write_report
from feedwharf.sources.specs import Specs, source_columns
from feedwharf.sources.target_tables import TargetTables

QUARANTINE = "quarantine"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def detect_header_drift(blocks: DataFrame, specs: Specs) -> DataFrame:
    """Compare each file's header with its table's source columns. Fields are mapped to columns by position."""
    line = F.col("line")
    pattern = delimited.delimiter_pattern("delimiter")
    header_names = F.transform(
        delimited.fields(line, F.col("delimiter"), pattern),
        lambda name: ascii_lower(name),
    )
    headers = (
        blocks.filter(F.col("first_line") == 0)
        .withColumn("line", delimited.header_line("text", pattern))
        .withColumn("expected", source_columns(specs))
        .withColumn(
            "found", F.when(line.isNotNull(), header_names).otherwise(F.array())
        )
    )
    expected = F.col("expected")
    found = F.col("found")
    status = (
        F.when(line.isNull(), "no_header")
        .when(found == expected, "ok")
        .when(F.sort_array(found) == F.sort_array(expected), "reordered")
        .when(F.size(found) > F.size(expected), "more_columns")
        .when(F.size(found) < F.size(expected), "fewer_columns")
        .otherwise("renamed")
    )
    column_matches = F.zip_with(
        found, expected, lambda left, right: left.eqNullSafe(right)
    )
    return headers.select(
        "object_key",
        "table_name",
        status.alias("status"),
        F.size(expected).alias("expected_count"),
        F.size(found).alias("found_count"),
        F.nullifzero(F.array_position(column_matches, False))
        .cast("int")
        .alias("first_difference"),
    )


def count_cast_failures(blocks: DataFrame, specs: Specs) -> DataFrame:
    """Count empty values and cast failures for each table and typed target column."""
    cells = (
        split_records(blocks.select("table_name", *BLOCK_COLUMNS))
        .select("table_name", "fields", F.inline(_typed_columns(specs)))
        .withColumn("value", _field_at(F.col("index")))
        .withColumn(
            "failed",
            F.when(F.expr(_cast_failure_sql("value", "rule", specs)), F.col("value")),
        )
    )
    # min() on strings needs a sort aggregate. Pre-aggregate so that only the few distinct failed values are sorted.
    group_columns = ["table_name", "column_name", "column_type"]
    counts = cells.groupBy(*group_columns, "failed").agg(
        F.count("*").alias("cells"), F.count("value").alias("filled")
    )
    return counts.groupBy(*group_columns).agg(
        F.sum("cells").alias("record_count"),
        (F.sum("cells") - F.sum("filled")).alias("null_count"),
        F.sum(F.when(F.col("failed").isNotNull(), F.col("cells")).otherwise(0)).alias(
            "failed_count"
        ),
        F.min("failed").alias("least_failed"),
    )


def profile_columns(blocks: DataFrame, specs: Specs) -> DataFrame:
    """Compute exact record and null counts, max length and approximate distinct count per table and source column."""
    profile = (
        split_records(blocks.select("table_name", *BLOCK_COLUMNS))
        .select(
            "table_name",
            "fields",
            F.posexplode(source_columns(specs)).alias("index", "column_name"),
        )
        .withColumn("value", _field_at(F.col("index")))
        .groupBy("table_name", "column_name")
        .agg(
            F.count("*").alias("record_count"),
            (F.count("*") - F.count("value")).alias("null_count"),
            F.max(F.length("value")).alias("max_length"),
            F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_PRECISION)).alias(
                "approx_distinct"
            ),
        )
    )
    # Avoid Spark's fallback to sort-based aggregation past 128 groups. There is only one sketch per column to hold.
    column_count = sum(len(spec.source_columns) for spec in specs.values())
    hash_agg_settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            column_count + 1
        )
    }
    with session_settings(blocks.sparkSession, hash_agg_settings):
        return materialize(profile)


def validate_records(blocks: DataFrame, specs: Specs) -> DataFrame:
    """Return each record with its rejection ``reason`` (null if valid) and its first failed cast's column and value."""
    records = split_records(blocks)
    expected_count = F.size(source_columns(specs))
    field_count = F.size("fields")
    cast_failures = F.expr(
        f"filter(typed_columns, typed -> {_cast_failure_sql('get(fields, typed.index)', 'typed.rule', specs)})"
    )
    reason = (
        F.when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(F.col("first_unfit").isNotNull(), "bad_value")
    )
    return (
        records.withColumn("typed_columns", _typed_columns(specs))
        .withColumn(
            "first_unfit",
            F.when(field_count == expected_count, F.get(cast_failures, 0)),
        )
        .select(
            *records.columns,
            reason.alias("reason"),
            field_count.alias("field_count"),
            "first_unfit.column_name",
            F.get("fields", F.col("first_unfit.index")).alias("raw_value"),
        )
    )


def load_with_quarantine(
    blocks: DataFrame, tables: TargetTables, lake: Lake, run: Run
) -> DataFrame:
    """Write valid records to their target tables and invalid records to quarantine, and return the invalid ones."""
    validated = validate_records(blocks, tables.specs)
    # Table names are part of a file name, so the slash prevents a collision with any table.
    quarantine_target = f"/{QUARANTINE}"

    def write_target(target: str, records: DataFrame) -> None:
        if target == quarantine_target:
            write_report(records.drop("target"), lake, QUARANTINE, run)
        else:
            tables.write(
                target,
                with_lineage(
                    records.select("source", "input_file_name", "fields"), run
                ),
            )

    routed = validated.withColumn(
        "target",
        F.when(F.col("reason").isNull(), F.col("table_name")).otherwise(
            quarantine_target
        ),
    )
    with small_write_tasks(blocks.sparkSession):
        written_targets = fan_out(
            routed, "target", [quarantine_target, *tables.widest_first()], write_target
        )
    if quarantine_target not in written_targets:
        write_report(validated.limit(0), lake, QUARANTINE, run)
    return read_report(blocks.sparkSession, lake, QUARANTINE, run, validated.schema)


def _field_at(index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    field = F.get("fields", index)
    return F.when(field != "", field)


def _typed_columns(specs: Specs) -> Column:
    """Return the non-string target columns of a row's table, in order, with their field ``index`` and cast ``rule``."""
    rules = _get_cast_rules(specs)
    columns_by_table = {
        name: [
            {
                "column_name": column.name,
                "column_type": column.type_name,
                "index": spec.source_columns.index(column.name.lower()),
                "rule": rules.index((column.type_name, column.time_format)),
            }
            for column in spec.typed_columns
        ]
        for name, spec in specs.items()
    }
    schema = "map<string, array<struct<column_name: string, column_type: string, index: int, rule: int>>>"
    return F.try_element_at(typed_lit(columns_by_table, schema), "table_name")


def _get_cast_rules(specs: Specs) -> list[tuple[str, str | None]]:
    """Return the distinct (type, time format) pairs used to parse strings. A ``rule`` is an index into this list."""
    pairs = (
        (column.type_name, column.time_format)
        for spec in specs.values()
        for column in spec.typed_columns
    )
    return list(dict.fromkeys(pairs))


def _cast_failure_sql(value: str, rule: str, specs: Specs) -> str:
    """Build a SQL predicate that is true when a non-empty string parses to null under its cast rule."""
    branches = [
        f"WHEN {index} THEN {build_parse_sql(value, *cast_rule)} IS NULL"
        for index, cast_rule in enumerate(_get_cast_rules(specs))
    ]
    return (
        f"{value} <> '' AND CASE {rule} {' '.join(branches)} END"
        if branches
        else "false"
    )
