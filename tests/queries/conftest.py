"""Fixtures that provide sample data and run small queries concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from feedwharf.queries.registry import discover_queries
from tests.support.executed import executed_plans
from tests.support.sample_tables import write_sample_tables

MAX_CONCURRENT_QUERIES = 4

# Operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class QueryResult(NamedTuple):
    rows: pa.Table
    columns: str


@pytest.fixture(scope="session")
def sample_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small input tables that cover edge cases."""
    return write_sample_tables(tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="class")
def answer(spark, request) -> Iterator[Callable[[str, str], QueryResult]]:
    """Yield a function that runs a named query against an input directory.

    A query on small tables leaves most cores idle, so the first call also submits the queries for the other selected
    tests in the class, each in its own session. Teardown asserts that no executed plan used an unscalable operator.
    """
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    futures: dict[tuple[str, str], Future] = {}

    def run_query(name: str, input_dir: str) -> QueryResult:
        result_df = discover_queries()[name](spark.newSession(), input_dir)
        return QueryResult(
            result_df.toArrow(), ", ".join(map(" ".join, result_df.dtypes))
        )

    def get_result(name: str, input_dir: str) -> QueryResult:
        if (name, input_dir) not in futures:
            futures.update(
                {
                    (query_name, input_dir): pool.submit(
                        run_query, query_name, input_dir
                    )
                    for query_name in selected_queries
                }
            )
        return futures[name, input_dir].result()

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    with executed_plans(spark) as plans:
        yield get_result
        pool.shutdown(cancel_futures=True)
    assert not [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_PLAN_NODES)
    ]
