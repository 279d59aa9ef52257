"""``mapInArrow`` helpers for work with no Spark built-in, such as opening ZIPs and processing individual files."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 16 << 20
BATCH_ROWS = 10_000
ROW_OVERHEAD_BYTES = 256


def expand_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with each row's ``input_cols`` values and emit one row for every tuple it yields.

    The result has the ``keep`` columns followed by those in the ``output_ddl`` schema. Output is streamed in
    size-limited Arrow batches, so one row can expand to more data than fits in a task's memory.
    """
    output_schema = StructType.fromDDL(output_ddl)
    output_types = to_arrow_schema(output_schema).types
    input_cols, keep, names = (
        list(input_cols),
        list(keep),
        [*keep, *output_schema.names],
    )

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], output_rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            pa.array(values, type=dtype)
            for values, dtype in zip(zip(*output_rows), output_types)
        ]
        return pa.RecordBatch.from_arrays(
            [*batch.select(keep).take(source_indices).columns, *columns], names=names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices = []
            output_rows = []
            size_bytes = 0
            for index, arguments in enumerate(zip(*batch.select(input_cols).columns)):
                for values in func(*(argument.as_py() for argument in arguments)):
                    source_indices.append(index)
                    output_rows.append(values)
                    size_bytes += ROW_OVERHEAD_BYTES + sum(
                        len(value) for value in values if isinstance(value, str)
                    )
                    if size_bytes >= BATCH_BYTES:
                        yield build_batch(batch, source_indices, output_rows)
                        source_indices = []
                        output_rows = []
                        size_bytes = 0
            if output_rows:
                yield build_batch(batch, source_indices, output_rows)

    schema = StructType([*(rows.schema[name] for name in keep), *output_schema])
    return rows.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        process_batches, schema
    )


def for_each_row(rows: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` with each row's values on the executors. Tasks may be retried, so it must be idempotent."""

    def apply_action(*values: object) -> tuple:
        action(*values)
        return ()

    _force_evaluation(expand_rows(rows, apply_action, rows.columns, "done boolean"))


def for_each_task(rows: DataFrame, action: Callable[[Iterator[tuple]], None]) -> None:
    """Like ``for_each_row``, but call ``action`` once per partition with an iterator over its rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        action(
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        yield from ()

    _force_evaluation(rows.mapInArrow(process_batches, "done boolean"))


def flat_map_sorted_groups(
    rows: DataFrame,
    order_by: Sequence[str],
    func: Callable[[str, Iterator[tuple]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Group by the first column, call ``func`` with each key and its sorted rows, and emit the tuples it yields.

    Spark sorts the rows by ``order_by`` and streams them, so unlike ``applyInPandas`` this never loads a whole group
    into memory. Each group is still processed by a single task, so use it only for groups of bounded size.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        output_rows = (
            values
            for key, group in groupby(input_rows, itemgetter(0))
            for values in func(key, group)
        )
        while chunk := list(islice(output_rows, BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    key_col = rows.columns[0]
    return (
        rows.repartition(key_col)
        .sortWithinPartitions(key_col, *order_by)
        .mapInArrow(process_batches, schema)
    )


def for_each_group(
    rows: DataFrame,
    order_by: Sequence[str],
    action: Callable[[str, Iterator[tuple]], None],
) -> None:
    """Like ``flat_map_sorted_groups``, for side effects. Tasks may be retried, so ``action`` must be idempotent."""

    def apply_action(key: str, group: Iterator[tuple]) -> tuple:
        action(key, group)
        return ()

    _force_evaluation(
        flat_map_sorted_groups(rows, order_by, apply_action, "done boolean")
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle or state. Duplicates across batches remain.

    Use this before a streaming ``dropDuplicates``, which, unlike the batch version, sends every duplicate of a key to
    one task.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(process_batches, rows.schema)


def _force_evaluation(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()
