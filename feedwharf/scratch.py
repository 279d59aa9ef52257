"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from feedwharf.errors import ConfigurationError
from feedwharf.folders import NO_CHECKSUM_OPTIONS, Folder
from feedwharf.session import unsorted_writes

# A row may contain an entire file. By default, Parquet checks the page size only every 100 to 10,000 rows, and
# readers decompress a 128 MB row group at once. With rows this large, either could use gigabytes of memory.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.block.size": str(8 << 20),
}


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedwharf-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/feedwharf/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it can be reused without recomputation."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


class WorkFolder(Folder):
    """Context manager for a temporary directory. It generates a unique path, so cleanup only deletes its own files."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = new_scratch_path(spark, prefix)
        super().__init__(spark, self.path)

    def __enter__(self) -> "WorkFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)

    def store(self, df: DataFrame, *additional_dfs: DataFrame) -> DataFrame:
        """Write a DataFrame to this directory and read it back. The result is valid until the context exits.

        Any ``additional_dfs`` must have the same columns and are appended in sequential jobs.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        for batch_df in (df, *additional_dfs):
            batch_df.write.mode("append").options(**NO_CHECKSUM_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def store_parts(self, df: DataFrame, partition_id: Column) -> dict[int, str]:
        """Write rows of any size partitioned by ``partition_id``, without a shuffle, and return the paths by ID."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        writer = df.withColumn("part_no", partition_id).write.options(
            **NO_CHECKSUM_OPTIONS, **LARGE_ROW_WRITE_OPTIONS
        )
        with unsorted_writes(df.sparkSession):
            writer.partitionBy("part_no").parquet(path)
        partition_dirs = Folder(df.sparkSession, path).matches("part_no=[0-9]*")
        return dict(
            sorted(
                (int(name.removeprefix("part_no=")), f"{path}/{name}")
                for name in partition_dirs
            )
        )
