"""Capture plans and metrics for all Spark executions in a job, including intermediate queries."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the formatted physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    baseline_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= baseline_execution_id:
            break
        plans.insert(0, execution.physicalPlanDescription())
    assert plans


@contextmanager
def rows_made(spark: SparkSession, described_by: str) -> Iterator[list[int]]:
    """Yield a list populated on exit with output row counts of plan nodes whose description contains ``described_by``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    with executed_plans(spark) as plans:
        yield row_counts
    executions = status_store.executionsList()
    for index, plan in enumerate(plans, executions.size() - len(plans)):
        if described_by in plan:
            execution_id = executions.apply(index).executionId()
            dot_graph = status_store.planGraph(execution_id).makeDotFile(
                status_store.executionMetrics(execution_id)
            )
            nodes = "\n".join(
                line for line in dot_graph.splitlines() if described_by in line
            )
            row_counts += [
                int(count.replace(",", ""))
                for count in re.findall(r"number of output rows: ([\d,]+)", nodes)
            ]


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the number of shuffle records written by each exchange."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    with executed_plans(spark) as plans:
        yield row_counts
    executions = status_store.executionsList()
    for index in range(executions.size() - len(plans), executions.size()):
        execution_id = executions.apply(index).executionId()
        dot_graph = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        row_counts += [
            int(count.replace(",", ""))
            for count in re.findall(r"shuffle records written: ([\d,]+)", dot_graph)
        ]


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the task count of each stage of the jobs run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts.extend(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
