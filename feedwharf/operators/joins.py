"""Joins that broadcast based on measured size and salt hot keys to handle skew.

Spark picks a join strategy from size estimates, which are far too low for a DataFrame expanded from a few rows, such
as by an explode or a file listing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from feedwharf.errors import ConfigurationError
from feedwharf.functions.quoting import quote_identifier, quote_identifiers
from feedwharf.session import core_count

BROADCAST_BYTES = 32 << 20
FEWEST_SALTS, MOST_SALTS = 8, 1000
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` while avoiding skew from hot keys.

    Uses a broadcast join if the lookup is small enough, and a salted shuffle join otherwise. Measuring the lookup
    evaluates it an extra time, so materialize it first if it is expensive to compute.
    """
    if how not in JOIN_TYPES:
        raise ConfigurationError(f"A lookup join is one of {JOIN_TYPES}, not {how!r}")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return join_salted(rows, lookup, on, how)


def join_unique(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, but without salting, for rows with unique join keys (e.g. one row per file)."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return join_sort_merge(rows, lookup, on, how)


def join_sort_merge(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join. Use it when both sides scale together and have no hot keys."""
    return left.join(right.hint("merge"), list(on), how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the rows fit in ``BROADCAST_BYTES``, measured from the data rather than plan statistics."""
    sizes = [F.count("*") * 8 * (len(rows.schema) + 2)]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.sum(F.octet_length(quote_identifier(field.name))))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(
                F.sum(
                    F.octet_length(F.col(quote_identifier(field.name)).cast("string"))
                )
            )
    return sum(size or 0 for size in rows.agg(*sizes).first()) <= BROADCAST_BYTES


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys across many tasks and replicates only their lookup rows.

    Hot keys are detected with a fixed-size sketch. A streaming DataFrame cannot be profiled in advance, so all of its
    keys are salted, using a small number of salts.
    """
    # Equal join keys only hash to the same value if their types match.
    key_types = dict(
        column
        for column in rows.dtypes
        if column[0] in on and column not in lookup.dtypes
    )
    lookup = lookup.withColumns(
        {
            name: F.col(quote_identifier(name)).cast(type_name)
            for name, type_name in key_types.items()
        }
    )
    if rows.isStreaming:
        num_salts, is_hot_key = FEWEST_SALTS, F.lit(True)
    else:
        num_salts = min(max(core_count(rows.sparkSession), FEWEST_SALTS), MOST_SALTS)
        key_hash = F.xxhash64(*quote_identifiers(on))
        hot_hashes = (
            rows.select(key_hash.alias("key_hash"))
            .freqItems(["key_hash"], support=1 / num_salts)
            .first()[0]
        )
        is_hot_key = key_hash.isin(hot_hashes)
    salted = rows.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))),
    )
    return join_sort_merge(salted, replicated, [*on, "_salt"], how).drop("_salt")
