"""Read delimited files with an explicit schema."""

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedwharf.errors import FileReadError
from feedwharf.functions.columns import typed_lit
from feedwharf.functions.delimited import (
    DEFAULT_DELIMITER,
    FileStats,
    inspect_text,
    iter_numbered_blocks,
)
from feedwharf.operators.conform import conform_to_schema
from feedwharf.operators.expand import expand_rows
from feedwharf.operators.records import bind_columns, split_records
from feedwharf.scratch import materialize
from feedwharf.session import repartition_paths
from feedwharf.sources.compression import CORRUPTION_ERRORS, iter_decompressed_chunks
from feedwharf.sources.object_store import ObjectStore
from feedwharf.sources.reader_options import (
    get_dialect_columns,
    has_bad_header,
    with_reader_options,
)

# Files above this uncompressed size have their blocks rebalanced across tasks for parsing.
LARGE_FILE_BYTES = 16 << 20

MISSING_FILE_REASON = "there is no such file"


class CsvReadResult(NamedTuple):
    """Records from the valid files, and the ``status`` and ``reason`` for each rejected file."""

    rows: DataFrame
    rejected: DataFrame


def read_blocks(files: DataFrame, root: str) -> DataFrame:
    """Read ``files`` (``object_key``, ``delimiter``) as text blocks, preserving the input columns.

    Every file yields at least one block, even if it is empty.
    """
    store = ObjectStore(files.sparkSession, root)

    def read_file(key: str, *dialect: object) -> Iterator[tuple]:
        try:
            with store.open(key) as stream:
                blocks = iter_numbered_blocks(
                    iter_decompressed_chunks(stream, key),
                    f"{store.root}/{key}",
                    *dialect,
                )
                yield next(blocks, (0, ""))
                yield from blocks
        except FileNotFoundError as error:
            raise FileReadError(f"There is no file {store.root}/{key}") from error

    input_cols = ["object_key", *get_dialect_columns(files.columns)]
    return expand_rows(
        repartition_paths(files, "object_key"),
        read_file,
        input_cols,
        "first_line bigint, text string",
        files.columns,
    )


def inspect_files(files: DataFrame, root: str, count_all: bool = True) -> DataFrame:
    """Read each file in full and add its ``FileStats`` and uncompressed ``size_bytes``, or a ``problem`` on failure."""
    store = ObjectStore(files.sparkSession, root)

    def inspect_file(key: str, *dialect: object) -> Iterator[tuple]:
        size_bytes = 0

        def read_chunks() -> Iterator[bytes]:
            nonlocal size_bytes
            with store.open(key) as stream:
                for chunk in iter_decompressed_chunks(stream, key):
                    size_bytes += len(chunk)
                    yield chunk

        try:
            stats = inspect_text(
                chunks := read_chunks(),
                f"{store.root}/{key}",
                *dialect,
                count_all=count_all,
            )
            deque(chunks, maxlen=0)
        except FileNotFoundError:
            yield *FileStats(), None, MISSING_FILE_REASON
        except (*CORRUPTION_ERRORS, LookupError) as error:
            yield *FileStats(), None, str(error)
        else:
            yield *stats, size_bytes, None

    input_cols = ["object_key", *get_dialect_columns(files.columns)]
    output_schema = (
        "record_count bigint, header_line string, size_bytes bigint, problem string"
    )
    return expand_rows(
        repartition_paths(files, "object_key"),
        inspect_file,
        input_cols,
        output_schema,
        files.columns,
    )


def read_with_options(
    files: DataFrame, root: str, schema: StructType, reader_options: DataFrame
) -> CsvReadResult:
    """Read any number of files (``object_key`` under ``root``, ``source``) using each source's reader options.

    Files are validated first, so a rejected file contributes no records. Its status is ``unreadable`` if it is missing,
    cannot be fully decompressed or has an unknown encoding, and ``bad_header`` if it fails the optional header check.
    """
    files = with_reader_options(files.select("object_key", "source"), reader_options)
    expected_header = typed_lit(
        [name.lower() for name in schema.names], "array<string>"
    )
    status = F.when(F.col("problem").isNotNull(), "unreadable").when(
        has_bad_header(expected_header), "bad_header"
    )
    inspected_df = materialize(
        inspect_files(files, root, count_all=False).withColumn("status", status)
    )

    valid_df = inspected_df.filter(F.col("status").isNull()).select(
        "object_key", "delimiter", "options", "size_bytes"
    )
    is_large = F.col("size_bytes") > LARGE_FILE_BYTES
    blocks_df = (
        read_blocks(valid_df.filter(is_large), root)
        .hint("rebalance")
        .union(read_blocks(valid_df.filter(~is_large), root))
    )
    reason = F.coalesce(
        "problem", F.concat(F.lit("the header is "), "header_line")
    ).alias("reason")
    rejected_df = inspected_df.dropna(subset="status").select(
        "object_key", "status", reason
    )
    return CsvReadResult(
        parse_blocks(blocks_df.drop("size_bytes"), schema), rejected_df
    )


def read_listed_files(
    files: DataFrame,
    root: str,
    schema: StructType,
    delimiter: str = DEFAULT_DELIMITER,
    header: bool = True,
) -> DataFrame:
    """Read any number of files, listed by ``object_key`` under ``root``, into one DataFrame.

    Each record keeps its file's metadata columns. A ``delimiter`` column in ``files`` overrides the argument. Fields
    map to ``schema`` by position, and values that cannot be cast become null. An unreadable file fails the job with an
    error that includes its path.
    """
    if "delimiter" not in files.columns:
        files = files.withColumn("delimiter", F.lit(delimiter))
    return parse_blocks(read_blocks(files, root), schema, header)


def parse_blocks(
    blocks_df: DataFrame, schema: StructType, header: bool = True
) -> DataFrame:
    """Parse text blocks into rows with the file metadata columns followed by the ``schema`` columns."""
    return _typed(bind_columns(split_records(blocks_df, header), schema.names), schema)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    delimiter: str = DEFAULT_DELIMITER,
    header: bool = True,
    **options: str | bool,
) -> DataFrame:
    """Read one or more paths with Spark's CSV source, adding each row's ``file_path``.

    Use this for dialects the reader options do not cover: ``options`` are passed to Spark unchanged. For example,
    ``enforceSchema=False`` enables header validation. Values are cast by the same rules as in the other readers.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame(
            [], StructType([StructField("file_path", StringType()), *schema])
        )
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    dialect = {"sep": delimiter, "header": header, "multiLine": True, "escape": '"'}
    try:
        df = (
            spark.read.schema(string_schema)
            .options(**{**dialect, **options})
            .csv(paths)
        )
    except AnalysisException as error:
        raise FileReadError(
            f"Cannot read {(error.getMessageParameters() or {}).get('path', paths[0])}"
        ) from error
    return _typed(df.select("_metadata.file_path", "*"), schema)


def _typed(rows: DataFrame, schema: StructType) -> DataFrame:
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    return conform_to_schema(
        rows,
        [(name, target_types.get(name, type_name)) for name, type_name in rows.dtypes],
    )
