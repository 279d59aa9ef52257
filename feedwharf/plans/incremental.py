"""Incremental reads of a catalog table by a downstream consumer that tracks its own watermark."""

import logging
from collections.abc import Callable

from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError, NoNewDataError
from feedwharf.functions.predicates import Bounds
from feedwharf.run import Run
from feedwharf.sources.catalog import CatalogTable
from feedwharf.sources.parquet import write_partitions
from feedwharf.sources.state import WRITE_ORDER, StateStore

log = logging.getLogger(__name__)


def copy_new_partitions(
    table: CatalogTable,
    path: str,
    state: StateStore,
    run: Run,
    *,
    consumer: str,
    first_mark: str,
    window_days: int,
    on_written: Callable[[int], None] | None = None,
) -> None:
    """Copy the ``ingest_ds`` partitions after the consumer's watermark to ``path``, one window at a time, up to today.

    Rows are tagged with ``run_no`` and ``mark_after``. Each window overwrites its partitions before its watermark is
    committed, so retries are idempotent. The watermark also advances past empty windows. ``on_written`` is called with
    the run number after each window is written.
    """
    if window_days < 1:
        raise ConfigurationError("A window is at least one day long")
    hwm_id, hwm_type = (
        f"{consumer}#{table.database}#{table.name}#ingest_ds",
        table.database,
    )
    consumer_records = state.records().filter(
        (F.col("hwm_id") == hwm_id) & (F.col("hwm_type") == hwm_type)
    )
    run_no, latest = consumer_records.agg(
        F.count("*"), F.max(F.struct(*WRITE_ORDER, "ingest_ds"))
    ).first()
    watermark = latest.ingest_ds if latest else first_mark
    state_record = table.spark.range(1, numPartitions=1).select(
        F.lit(hwm_id).alias("hwm_id"),
        F.lit(hwm_type).alias("hwm_type"),
        F.lit(
            max(latest.audit_timestamp, run.audit_timestamp)
            if latest
            else run.audit_timestamp
        ).alias("audit_timestamp"),
    )

    while watermark < run.today:
        window = {
            "type": "date",
            "format": "%Y%m%d",
            "value": watermark,
            "increment": window_days,
        }
        run_no = run_no + 1
        watermark = Bounds.from_config(window).end
        try:
            rows = table.read(where={"ingest_ds": window})
        except NoNewDataError:
            log.info(
                "%s has nothing in the %d days up to %s", table, window_days, watermark
            )
        else:
            tagged = rows.withColumns(
                {"run_no": F.lit(run_no), "mark_after": F.lit(watermark)}
            )
            write_partitions(tagged, path, ["ingest_ds"])
            if on_written:
                on_written(run_no)
        state.append(state_record.withColumn("ingest_ds", F.lit(watermark)))
