"""Input preparation and intermediate storage shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.operators.ordered import get_last_row_per_group
from feedwharf.scratch import WorkFolder
from feedwharf.session import session_settings

STEP_SETTINGS = {
    # Every step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers process a few megabytes of text at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # For the same reason, scans do not need to decode thousands of texts per batch.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Keep row groups small: a row can be a megabyte, and a reader may decompress a whole row group at once.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
    # Most columns are hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[WorkFolder]:
    """Yield a shared scratch folder for one operator's steps. Its tables are readable until the context exits."""
    with session_settings(spark, STEP_SETTINGS), WorkFolder(spark, label) as work:
        yield work


def deduplicate_by_id(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Select the given columns, drop rows with a null id, and keep the row that sorts last for each id.

    The id column is checked for duplicates first, so the full table is not shuffled when ids are already unique.
    """
    df = df.select(F.col(id_column).cast("bigint"), *columns).filter(
        F.col(id_column).isNotNull()
    )
    duplicate_id_count = (
        df.groupBy(id_column).count().filter(F.col("count") > 1).count()
    )
    return get_last_row_per_group(df, [id_column], []) if duplicate_id_count else df


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id`` and ``text``, replacing null text with an empty string."""
    return deduplicate_by_id(docs, "doc_id", "text").withColumn(
        "text", F.coalesce("text", F.lit(""))
    )
