"""Data quality checks on the stored target tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.operators.setops import union_all
from feedwharf.run import Run
from feedwharf.sources.catalog import CatalogTable, materialize_catalog_scan
from feedwharf.sources.target_tables import TargetTables


def summarize_catalog_partitions(
    spark: SparkSession, tables: Sequence[CatalogTable]
) -> DataFrame:
    """Return the ``column_count`` and ``row_count`` per table and ``source``, as read through the catalog."""

    def scan_table(table: CatalogTable) -> DataFrame:
        df = table.read(allow_empty=True)
        column_count = F.lit(len(df.columns)).alias("column_count")
        return df.select(F.lit(table.name).alias("table_name"), "source", column_count)

    if not tables:
        return spark.createDataFrame(
            [], "table_name string, source string, column_count int, row_count bigint"
        )
    combined_df = union_all([scan_table(table) for table in tables])
    return materialize_catalog_scan(
        combined_df.groupBy("table_name", "source", "column_count").agg(
            F.count("*").alias("row_count")
        )
    )


def compute_freshness(tables: TargetTables, run: Run) -> DataFrame:
    """Compute data freshness per table and source from the maximum values of the lineage columns.

    A partition keeps its rows when a delivery omits its table, so a healthy feed can still have stale partitions.
    ``days_old`` counts the days from the partition's file date to the run date, and ``days_behind_feed`` to the latest
    file date across the feed's tables.
    """
    partitions = (
        tables.read_all("source", "ingest_ds", "ingest_ts")
        .distinct()
        .groupBy("table_name", "source")
        .agg(F.max("ingest_ds").alias("max_ds"), F.max("ingest_ts").alias("max_ts"))
    )
    file_date = keys.as_date("max_ds")
    return partitions.withColumns(
        {
            "days_old": F.datediff(F.lit(run.clock.date()), file_date),
            "days_behind_feed": F.datediff(
                F.max(file_date).over(Window.partitionBy("source")), file_date
            ),
        }
    )
