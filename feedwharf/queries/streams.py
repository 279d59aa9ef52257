"""Queries that replay an input table through a streaming job, stopping and resuming it between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.functions.readings import parse_column
from feedwharf.queries.inputs import RUN, Inputs, with_bus_date
from feedwharf.streaming.arrivals import DeliveryMonitor, LateArrivalMonitor
from feedwharf.streaming.ingest import ArchiveStream, UpsertStream, append_staged_files
from feedwharf.streaming.replay import replay, replay_in_order


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives as a stream and return all records in the final tables."""
    inputs = Inputs(spark, data_dir)
    job = ArchiveStream(inputs.feeds, inputs.specs, inputs.lake, RUN)
    replay(inputs.raw_archives, job.consume, scatter_by=["object_key"])
    return job.tables.read_all("source", "archive_key", "input_file_name", "row_text")


def stream_append_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each staged retail price extract exactly once to a dated history table, and return its records."""
    inputs = Inputs(spark, data_dir)
    spec = inputs.specs["retail_prices"]
    table_path = inputs.tables.path(spec.name)
    checkpoint_dir = inputs.lake.stream(spec.name)

    def append_stream(stream_df: DataFrame) -> None:
        append_staged_files(
            stream_df, inputs.configs, spec, table_path, checkpoint_dir, RUN
        )

    replay(inputs.staged_files, append_stream, scatter_by=["object_key"])
    data_columns = (column.name for column in spec.data_columns)
    return inputs.tables.read(spec.name).select(
        "source", "input_file_name", "business_date", *data_columns
    )


def stream_upsert_paperwork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of extract rows into a keyed paperwork table and return the table."""
    inputs = Inputs(spark, data_dir)
    paperwork_df = inputs.table("paperwork_batches")
    site_column = "paperworkbatch_site_key"
    status_column = "paperworkbatch_submit_status"
    warnings_column = "paperworkbatch_warnings"
    job = UpsertStream(paperwork_df, inputs.lake.stream("paperwork"))
    replay(
        paperwork_df,
        job.consume,
        scatter_by=["paperworkbatch_key", "ts", "input_file_name"],
    )
    return with_bus_date(job.table.read()).select(
        F.col("row_key").alias("paperworkbatch_key"),
        parse_column(site_column, "bigint").alias(site_column),
        "bus_date",
        parse_column(status_column, "bigint").alias(status_column),
        parse_column(warnings_column, "bigint").alias(warnings_column),
        "ts",
    )


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of arrival events and return daily totals per feed directory."""
    inputs = Inputs(spark, data_dir)
    job = DeliveryMonitor(spark, inputs.lake.stream("deliveries"))
    replay(inputs.listing, job.consume, scatter_by=["object_key"])
    return job.totals.read()


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running watermarks over a stream of arrival events and return the late-arriving objects."""
    inputs = Inputs(spark, data_dir)
    job = LateArrivalMonitor(spark, inputs.lake.stream("late_arrivals"))
    replay_in_order(inputs.listing, job.consume, time_column="last_modified")
    return job.late_objects().drop("arrival_ds")
