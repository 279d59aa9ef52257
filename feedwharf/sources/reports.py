"""Read and write job report tables, partitioned by run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwharf.folders import NO_CHECKSUM_OPTIONS
from feedwharf.run import Lake, Run
from feedwharf.sources.parquet import read_table


def write_report(df: DataFrame, lake: Lake, name: str, run: Run) -> None:
    """Write a run's partition of the report ``name``. A rerun overwrites it, even if ``df`` is empty."""
    df.write.mode("overwrite").options(**NO_CHECKSUM_OPTIONS).parquet(
        _get_partition_path(lake, name, run)
    )


def read_report(
    spark: SparkSession, lake: Lake, name: str, run: Run, schema: StructType | str
) -> DataFrame:
    """Read a run's partition of the report ``name`` with ``schema``. Return an empty DataFrame if it is missing."""
    return read_table(spark, _get_partition_path(lake, name, run), schema)


def materialize_report(df: DataFrame, lake: Lake, name: str, run: Run) -> DataFrame:
    """Write a report and read it back, so that downstream use does not recompute it."""
    write_report(df, lake, name, run)
    return read_report(df.sparkSession, lake, name, run, df.schema)


def _get_partition_path(lake: Lake, name: str, run: Run) -> str:
    return f"{lake.report(name)}/run_id={run.run_id}"
