"""Small general-purpose column helpers."""

import json
import string
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regular expression matches anywhere in ``text``."""
    return F.regexp_like(text, F.lit(pattern))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z only, so Unicode homoglyphs such as the Kelvin sign are not converted to ASCII letters."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def typed_lit(value: list | dict, type_name: str) -> Column:
    """Create a nested literal with an explicit type. Unlike ``lit``, this supports maps, structs and empty lists."""
    return F.from_json(F.lit(json.dumps(value)), type_name)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literals, avoiding the Python worker ``createDataFrame`` needs on every read."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_lit(rows, f"array<struct<{schema}>>"))
    )


def timestamp_lit(timestamp: datetime, type_name: str = "timestamp") -> Column:
    """Create a timestamp literal, parsed like timestamps in the data. ``lit`` would use the driver's time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast(type_name)
