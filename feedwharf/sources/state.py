"""The state store: an append-only table of high-water mark records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.operators.ordered import get_last_row_per_group
from feedwharf.sources.parquet import read_table

RECORD_KEY = ("hwm_id", "hwm_type")
WRITE_ORDER = ("audit_timestamp", "write_id")
SETTINGS = ("active", "pattern", "ingest_ds", "ingest_ts", "max_days", "max_objects")

RECORD_TYPES = {
    "write_id": "bigint",
    "hwm_id": "string",
    "hwm_type": "string",
    "audit_timestamp": "string",
    "active": "boolean",
    "pattern": "string",
    "ingest_ds": "string",
    "ingest_ts": "string",
    "max_days": "string",
    "max_objects": "string",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in RECORD_TYPES.items()
)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each ``hwm_id`` and ``hwm_type``."""
    return get_last_row_per_group(records, RECORD_KEY, WRITE_ORDER)


class StateStore:
    """Append-only store, so a write cannot corrupt earlier state. Only one run may write at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def records(self) -> DataFrame:
        """Read all records. An uninitialized store is empty; a corrupt store raises instead of reading as empty."""
        return read_table(self.spark, self.path, RECORD_SCHEMA)

    def restore(self, records: DataFrame) -> None:
        """Import records from another store, preserving their ``write_id`` values."""
        typed_df = records.select(
            *(F.col(name).cast(type_name) for name, type_name in RECORD_TYPES.items())
        )
        typed_df.write.mode("append").parquet(self.path)

    def append(self, records: DataFrame) -> None:
        """Append records, at most one per ID and type, with ``write_id`` values above the current maximum.

        Setting columns missing from ``records`` are stored as null.
        """
        max_write_id = self.records().agg(F.max("write_id")).first()[0] or 0
        missing_settings = {
            name: F.lit(None) for name in SETTINGS if name not in records.columns
        }
        self.restore(
            records.withColumns(
                {
                    **missing_settings,
                    "write_id": F.monotonically_increasing_id() + (max_write_id + 1),
                }
            )
        )
