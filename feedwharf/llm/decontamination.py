"""Detect benchmark contamination with spaced seeds (Ma, Tromp and Li, 2002), tolerating word substitutions.

A *mask* such as ``1110010111`` selects the words at its ones and ignores those at its zeros. The hash of the selected
words at a position is a *seed*. Training document seeds are joined with benchmark seeds, and each hit is then verified
by comparing the surrounding words. The masks are chosen so that every overlap within the tolerance matches at least one.

Uses only built-in Spark expressions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.llm.frames import get_document_texts, workspace
from feedwharf.operators.joins import join_lookup, join_unique
from feedwharf.operators.wide_rows import join_files_by_key
from feedwharf.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    An item shorter than the window must match exactly and in full. An item shorter than the first mask, which has no
    zeros, is matched on the hash of all its words. A single-word item therefore overlaps every text containing that
    word, however common it is.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self) -> None:
        if (
            not self.masks
            or set(self.masks[0]) != {"1"}
            or any(set(mask) - {"0"} != {"1"} for mask in self.masks)
        ):
            raise ConfigurationError(
                "Masks are made of ones and zeros, and the first of ones only"
            )
        if not 0 <= self.substitutions < self.window:
            raise ConfigurationError(
                "A window must be longer than its number of substitutions"
            )
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ConfigurationError(
                    f"The masks would miss an overlap with substitutions at {mismatch_positions}"
                )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, ``n_items`` overlapped, and the longest overlap.

    The longest overlap is reported as ``item_id`` and ``overlap_words``, with ties broken by the smallest item id. A
    clean document has a null ``item_id`` and 0 ``overlap_words``. See ``find_overlaps`` for other edge cases.
    """
    texts = get_document_texts(docs)
    longest_overlap = F.min(F.struct(-F.col("n_words"), "item_id"))
    overlap_stats = (
        _compute_overlaps(texts, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            longest_overlap["item_id"].alias("item_id"),
            F.max("n_words").cast("bigint").alias("overlap_words"),
        )
    )
    flagged = join_unique(
        texts.select("doc_id"), materialize(overlap_stats), ["doc_id"], "left"
    )
    return flagged.fillna(0, ["n_items", "overlap_words"]).select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "overlap_words",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    Returns one row per overlapping alignment of an item with a document: ``doc_id``, ``item_id``, the zero-based start
    positions ``doc_word`` and ``item_word``, and ``n_words`` from there to the end of the last matching window. Text
    is tokenized into lowercase runs of letters and digits, so whitespace and punctuation are ignored. Null and empty
    texts never match. Items are deduplicated, and are searched for even if their id is null or not unique. Null and
    duplicate document ids, extra columns and empty inputs follow the package conventions.
    """
    return _compute_overlaps(get_document_texts(docs), benchmark, rule)


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    with workspace(texts.sparkSession, "decontamination") as work:
        items = benchmark.select("item_id", _words().alias("words")).distinct()
        items = work.store(items.withColumn("item", F.xxhash64("item_id", "words")))
        word_count = F.size("words")
        short_lengths = (
            items.filter(word_count.between(1, len(rule.masks[0]) - 1))
            .select(word_count)
            .distinct()
            .collect()
        )
        exact_masks = tuple("1" * length for (length,) in sorted(short_lengths))
        item_seeds = work.store(
            _generate_seeds(items, "item", rule.masks, exact_masks).withColumnRenamed(
                "position", "item_position"
            )
        )

        doc_seeds = _generate_seeds(
            texts.select("doc_id", _words().alias("words")),
            "doc_id",
            (*rule.masks, *exact_masks),
        )
        hits = work.store(
            join_lookup(doc_seeds, item_seeds, ["seed"])
            .groupBy(
                "doc_id",
                "item",
                (F.col("position") - F.col("item_position")).alias("shift"),
            )
            .agg(
                F.min("item_position").alias("first_hit"),
                F.max("item_position").alias("last_hit"),
            )
        )

        candidates = join_files_by_key(
            texts, hits.select("doc_id").distinct(), "doc_id"
        )
        # Wrap in explode so that each document is tokenized once; a plain column would be recomputed for every hit.
        candidates = candidates.select(
            "doc_id", F.explode(F.array(_words())).alias("doc_words")
        )
        return materialize(
            _verify_hits(
                join_lookup(join_unique(candidates, hits, ["doc_id"]), items, ["item"]),
                rule,
            )
        )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _generate_seeds(
    df: DataFrame,
    id_column: str,
    masks: tuple[str, ...],
    exact_masks: tuple[str, ...] = (),
) -> DataFrame:
    """Return ``id_column``, ``position`` and ``seed`` for every mask at every position in ``words``.

    The seed is null where the mask does not fit. ``exact_masks`` fit only where they cover all of a row's words.
    """
    position = F.col("position")
    word_count = F.size("words")
    fit_conditions = [position + len(mask) <= word_count for mask in masks] + [
        (position == 0) & (word_count == len(mask)) for mask in exact_masks
    ]
    seeds = [
        F.when(
            fits,
            F.xxhash64(
                F.lit(mask_index),
                *(
                    F.get("words", position + offset)
                    for offset in _get_mask_offsets(mask)
                ),
            ),
        )
        for mask_index, (mask, fits) in enumerate(
            zip((*masks, *exact_masks), fit_conditions)
        )
    ]
    positions = F.sequence(
        F.lit(0), F.greatest(word_count - min(map(len, masks)), F.lit(0))
    )
    return df.withColumn("position", F.explode(positions)).select(
        id_column, "position", F.explode(F.array(*seeds)).alias("seed")
    )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare the words within one window of the seed hits, and keep alignments with a window that satisfies ``rule``."""
    shift, item_size = F.col("shift"), F.size("words")
    start = F.greatest(F.col("first_hit") - rule.window, -shift, F.lit(0))
    length = (
        F.least(F.col("last_hit") + rule.window, item_size, F.size("doc_words") - shift)
        - start
    )
    word_slices = F.slice("words", start + 1, length), F.slice(
        "doc_words", start + shift + 1, length
    )
    aligned = hits.select(
        "doc_id",
        "item",
        "item_id",
        "shift",
        start.alias("start"),
        F.least(item_size, F.lit(rule.window)).alias("width"),
        F.zip_with(
            *word_slices, lambda item_word, doc_word: item_word == doc_word
        ).alias("same"),
    )

    offset, width = F.col("offset"), F.col("width")
    max_mismatches = F.when(width == rule.window, rule.substitutions).otherwise(0)
    mismatch_count = F.size(F.array_remove(F.slice("same", offset + 1, width), True))
    windows = aligned.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("same")))
    )
    matching_windows = windows.filter(
        (offset + width <= F.size("same")) & (mismatch_count <= max_mismatches)
    )
    overlap_start = F.min(F.col("start") + offset)
    return (
        matching_windows.groupBy("doc_id", "item", "item_id", "shift")
        .agg(
            (overlap_start + shift).alias("doc_word"),
            overlap_start.alias("item_word"),
            (F.max(F.col("start") + offset + width) - overlap_start).alias("n_words"),
        )
        .drop("item", "shift")
    )
