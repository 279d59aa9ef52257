"""Helpers for comparing results as multisets of rows, ignoring row order."""

import io
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} of {expected_counts.total()} missing, such as {list(missing)[:3]}"
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column as a sorted list."""
    return sorted(value for (value,) in collect_rows(df.select(column)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(query).arrow())


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value
