"""Replay a stored table through a streaming job, for reprocessing or testing against historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.folders import Folder
from feedwharf.scratch import WorkFolder
from feedwharf.streaming.runner import read_inbox_stream

DEFAULT_NUM_BATCHES = 3

StreamJob = Callable[[DataFrame], None]


def replay(
    df: DataFrame,
    job: StreamJob,
    scatter_by: Sequence[str],
    waves: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay all rows out of order in ``waves`` batches of roughly equal size, assigned by hashing ``scatter_by``."""
    _replay_batches(df, F.pmod(F.xxhash64(*scatter_by), F.lit(waves)), job)


def replay_in_order(
    df: DataFrame, job: StreamJob, time_column: str, waves: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay all rows in ``waves`` batches of roughly equal size, covering ascending ranges of ``time_column``."""
    if waves < 2:
        raise ConfigurationError("A replay in order needs at least two waves")
    event_time = F.unix_micros(F.col(time_column).cast("timestamp"))
    bounds = df.agg(
        F.percentile_approx(event_time, [i / waves for i in range(1, waves)], 100)
    ).first()[0]
    _replay_batches(
        df,
        sum(
            (F.when(event_time > bound, 1).otherwise(0) for bound in bounds or []),
            F.lit(0),
        ),
        job,
    )


def _replay_batches(df: DataFrame, batch_id_col: Column, job: StreamJob) -> None:
    """Move one batch at a time into an inbox folder, restarting the streaming job after each."""
    spark = df.sparkSession
    with WorkFolder(spark, "replay") as work_folder:
        inbox = f"{work_folder.path}/inbox"
        Folder(spark, inbox).create()
        for batch_id, folder in work_folder.store_parts(df, batch_id_col).items():
            Folder(spark, folder).move_to(f"{inbox}/{batch_id}")
            job(read_inbox_stream(spark, inbox, df.schema))
