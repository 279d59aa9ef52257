"""Corpus table readers and settings shared by the predefined queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.folders import Folder
from feedwharf.operators.wide_rows import join_files_by_key
from feedwharf.session import core_count

# Tokenizer used to plan training batches.
TRAINING_TOKENIZER = "byte_bpe_50k.tiktoken"

# Below this many bytes per core, a table is too small for Spark to partition well on read.
SMALL_TABLE_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process. Small tables with few files are repartitioned across cores."""
    df = read_table(spark, data_dir, name)
    num_cores = core_count(spark)
    is_small = (
        Folder(spark, f"{data_dir}/{name}.parquet").size_bytes()
        < num_cores * SMALL_TABLE_BYTES
    )
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents that ``labels`` (``doc_id``, ``quality``, ``toxic``) marks as good and doesn't flag as toxic."""
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    doc_id = F.col("doc_id").cast("bigint")
    return join_files_by_key(
        docs.select(doc_id, "text"), trusted_labels.select(doc_id).distinct(), "doc_id"
    )
