"""Read folders as file streams and run streaming queries with the ``availableNow`` trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedwharf.folders import Folder

BATCH_BYTES = 64 << 30

# By default, Spark silently ignores files more than a week older than the newest file it has seen.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files under ``inbox``, oldest first, in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).options(
        **FILE_SOURCE_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(inbox)


def read_archive_stream(
    spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the ZIP files in a raw folder as ``object_key`` and ``content``. Each file must be smaller than 2 GB."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(
            **FILE_SOURCE_OPTIONS,
            pathGlobFilter="*.[zZ][iI][pP]",
            maxBytesPerTrigger=batch_bytes
        )
        .load(root)
    )
    key_start = len(Folder(spark, root).uri.rstrip("/") + "/") + 1
    return files.select(
        F.substr("path", F.lit(key_start)).alias("object_key"), "content"
    )


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Resume from ``checkpoint_path``, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
