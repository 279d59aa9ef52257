"""Filter wide rows, each holding a whole file, by a list of keys without shuffling the non-matching rows.

Any number of keys is aggregated into a bounded-size Bloom filter that is applied in the scan stage. Each key sets a few
bits of one 64-bit word, so the filter is a small table of words and a membership test is a single broadcast join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.operators.joins import fits_broadcast

# 67 million bits: a false positive rate of about 5% at ten million keys.
BLOOM_FILTER_WORDS = 1 << 20
BITS_PER_KEY = 4


def bloom_filter_files(
    files: DataFrame, lookup: DataFrame, key: str, option_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the files whose ``key`` is in ``lookup``, plus a few false positives, without shuffling ``files``.

    A file is returned once per combination of ``option_columns`` (such as a delimiter) it has in ``lookup``, and rarely
    with another. This lets a job process the files in place and then join only the results with ``lookup``.
    """
    num_variants = (
        lookup.select(*option_columns).distinct().count() if option_columns else 1
    )
    key_hash = F.xxhash64(key)
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * BITS_PER_KEY),
        F.lit(max(BLOOM_FILTER_WORDS // max(num_variants, 1), 1)),
    )
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    ]
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), masks)

    bloom_filter = lookup.groupBy(word_index.alias("_word"), *option_columns).agg(
        F.bit_or(mask).alias("_bits")
    )
    candidates = files.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word"
    )
    return candidates.filter(F.col("_bits").bitwiseAND(mask) == mask).drop(
        "_word", "_bits"
    )


def join_files_by_key(files: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``. If ``lookup`` is too large to broadcast, matching files are shuffled once, with no sort."""
    if fits_broadcast(lookup):
        return files.join(F.broadcast(lookup), key)
    return bloom_filter_files(files, lookup, key).join(lookup.hint("shuffle_hash"), key)
