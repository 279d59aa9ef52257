"""Raw object keys to exclude from runs: those in each feed's deployed config, and those added later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.run import Lake
from feedwharf.sources.keyed_table import KeyedTable


def get_configured_exclusions(feeds_df: DataFrame) -> DataFrame:
    """Return the ``source`` and full ``object_key`` for each entry in the feeds' ``exclude_keys``."""
    keys_df = feeds_df.withColumn(
        "relative_key", F.explode(F.array_compact("exclude_keys"))
    )
    return keys_df.select(
        "source",
        F.concat_ws("/", "database_name", "feed_name", "relative_key").alias(
            "object_key"
        ),
    )


def get_exclusions_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    return KeyedTable(
        spark,
        lake.exclusions,
        "source string, object_key string",
        lambda df: df.distinct(),
    )


def get_all_exclusions(feeds_df: DataFrame, lake: Lake) -> DataFrame:
    return get_configured_exclusions(feeds_df).union(
        get_exclusions_table(feeds_df.sparkSession, lake).read_uncombined()
    )
