"""Fan out a DataFrame to multiple outputs without recomputing it for each one."""

import math
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.folders import Folder
from feedwharf.functions.columns import typed_lit
from feedwharf.scratch import WorkFolder
from feedwharf.session import TASK_BYTES, run_concurrently, allocate_tasks

Result = TypeVar("Result")

# Without a minimum, Spark would split even a tiny target across all cores, which other targets' jobs already use.
LEAST_TASK_BYTES = 128 << 10

# Size is only a rough proxy for a target's workload, so schedule enough tasks per core to balance the load.
TASKS_PER_CORE = 12


def fan_out(
    rows: DataFrame,
    target_col: str,
    targets: Sequence[str],
    job: Callable[[str, DataFrame], Result],
) -> dict[str, Result]:
    """Run ``job(target, target_df)`` concurrently for each of the ``targets`` present in ``target_col``.

    The rows are staged once, partitioned by target and without a shuffle, so each job reads only its own partition.
    The staged data is deleted afterwards, so jobs must not return lazy results. Returns the results keyed by target.
    """
    spark = rows.sparkSession
    target_index = F.array_position(
        typed_lit(list(targets), "array<string>"), F.col(target_col)
    )
    with WorkFolder(spark, "fan-out") as work:
        partitions = work.store_parts(rows, target_index)
        folders = {
            target: partitions[index]
            for index, target in enumerate(targets, 1)
            if index in partitions
        }
        sizes = {
            target: Folder(spark, folder).size_bytes()
            for target, folder in folders.items()
        }
        task_counts = allocate_tasks(
            spark,
            {target: size / LEAST_TASK_BYTES for target, size in sizes.items()},
            TASKS_PER_CORE,
        )

        def run_job(target: str) -> Result:
            max_tasks = max(task_counts[target], math.ceil(sizes[target] / TASK_BYTES))
            return job(
                target,
                spark.read.schema(rows.schema)
                .parquet(folders[target])
                .coalesce(max_tasks),
            )

        return dict(zip(folders, run_concurrently(spark, run_job, folders)))
