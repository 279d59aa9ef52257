"""Perplexity-based quality filter: reject documents that are outliers under a language model of trusted text."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.llm.arrays import rebatch_by_bytes
from feedwharf.llm.frames import deduplicate_by_id, workspace
from feedwharf.llm.kneser_ney import train_model
from feedwharf.llm.ngrams import SPLITTING_BYTES
from feedwharf.llm.parcels import MOST_WAVES
from feedwharf.llm.perplexity import estimate_scoring_size, compute_perplexity
from feedwharf.llm.words import build_shingle_sets
from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.scratch import WorkFolder, materialize

# Bin width for log perplexity. Quantiles are accurate to within one bin.
LOG_BIN_WIDTH = 0.001

# Minimum ratio between the two quantiles, since both could fall inside one large cluster of near duplicates.
MIN_SPREAD = 1.25

# Minimum number of distinct held-out scores per language, so that a single outlier cannot set both quantiles.
MIN_HELD_OUT = 4

# Shingle size for measuring repetition, in unnormalized words.
SHINGLE_WORDS = 3


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    quantiles: tuple[float, float] = (0.5, 0.75),
    margin: float = 5.0,
    max_repeated: float = 0.5,
) -> DataFrame:
    """Score documents (``doc_id``, ``text``, ``lang``) with a Kneser-Ney model trained on all ``text`` in ``trusted``.

    Each language's threshold is calibrated on held-out trusted text, so no amount of low-quality input can raise it: a
    second model is trained on half of the trusted texts and scores the other half. A trusted text's language comes from
    its ``lang`` column or, if that column is missing, from documents with the same text. Repeating a fluent line does
    not raise its perplexity, so a text is also rejected if its fraction of duplicate 3-word shingles exceeds
    ``max_repeated``. Set it to 1 to disable this check.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``repeated_share``, ``max_perplexity`` and ``kept``; see
    ``apply_language_thresholds`` for the threshold. Null texts and texts without words get null scores and are
    rejected. If there is no trusted text, all other documents get the same perplexity, which is within the threshold.
    Null and duplicate ids, extra columns and empty input follow the package conventions.
    """
    if not 0 <= max_repeated <= 1:
        raise ConfigurationError("The share of repeats must be between 0 and 1")
    docs = deduplicate_by_id(docs, "doc_id", "text", "lang").withColumn(
        "text", F.coalesce("text", F.lit(""))
    )
    with workspace(docs.sparkSession, "quality") as work:
        # One wave (processing pass) of the full corpus must fit on disk anyway, so no other step needs smaller waves.
        wave_entries = estimate_scoring_size(docs)[1] // MOST_WAVES
        held_out = _score_held_out(trusted, order, wave_entries, work)
        scores = _train_and_score(docs, trusted, order, wave_entries, work)
        docs = docs.withColumn("fingerprint", F.xxhash64("text"))
        shingle_counts = docs.mapInArrow(
            _count_distinct_shingles,
            docs.drop("text").schema.toDDL() + ", distinct_runs bigint",
        )
        total_shingles = F.when(
            F.col("n_words") > 0,
            F.greatest(F.col("n_words") - SHINGLE_WORDS + 1, F.lit(1)),
        )
        scores = work.store(
            join_sort_merge(shingle_counts, scores, ["doc_id"])
            .withColumn(
                "repeated_share",
                (total_shingles - F.col("distinct_runs")) / total_shingles,
            )
            .drop("distinct_runs")
        )
        lang_cols = ["lang"] if "lang" in trusted.columns else []
        trusted_hashes = work.store(
            trusted.select(F.xxhash64("text").alias("fingerprint"), *lang_cols)
        )
        languages = (
            (trusted_hashes if lang_cols else scores)
            .select("fingerprint", "lang")
            .distinct()
        )
        held_out = join_sort_merge(held_out, languages, ["fingerprint"])
        trusted_hashes = trusted_hashes.select(
            "fingerprint", F.lit(True).alias("trained_on")
        ).distinct()
        scores = work.store(
            join_lookup(scores, trusted_hashes, ["fingerprint"], "left").drop(
                "fingerprint"
            )
        )
        classified = apply_language_thresholds(
            scores, quantiles, margin, held_out, F.col("trained_on").isNull()
        )
        passes_filters = F.col("kept") & (F.col("repeated_share") <= max_repeated)
        return materialize(
            classified.withColumn("kept", passes_filters).drop("trained_on")
        )


def apply_language_thresholds(
    scores: DataFrame,
    quantiles: tuple[float, float],
    margin: float,
    held_out: DataFrame | None = None,
    is_unseen: Column | None = None,
) -> DataFrame:
    """Add ``max_perplexity``, the threshold for each row's ``lang``, and ``kept``: whether ``perplexity`` is within it.

    Given a language's low and high ``quantiles``, the threshold is ``high * (high / low) ** margin``. A margin of 0
    cuts at the upper quantile. A larger margin rejects only outliers and leaves a clean corpus intact. Tied scores,
    such as those of duplicates, count once and get the same result. Rows with a null language form their own group.

    Quantiles are computed from ``held_out`` (the ``lang`` and ``perplexity`` of clean texts) if given, otherwise from
    ``scores``. A language with too few held-out texts falls back to its own rows outside the training set, selected by
    ``is_unseen``. The fallback halves the quantile levels, so low-quality text reaches them only if it is a clear
    majority. A language without such rows has no threshold.
    """
    if not 0 < quantiles[0] <= quantiles[1] <= 1 or margin < 0:
        raise ConfigurationError(
            "Quantiles must rise within (0, 1], and the margin must not be negative"
        )
    unseen_scores = scores if is_unseen is None else scores.filter(is_unseen)
    if held_out is None:
        thresholds = _compute_thresholds(unseen_scores, quantiles, margin)
    else:
        thresholds = materialize(
            _compute_thresholds(held_out, quantiles, margin).filter(
                F.col("n_scores") >= MIN_HELD_OUT
            )
        )
        fallback = _compute_thresholds(
            unseen_scores, (quantiles[0] / 2, quantiles[1] / 2), margin
        )
        thresholds = thresholds.union(
            join_sort_merge(fallback, thresholds, ["language"], "left_anti")
        )
    result_cols = {
        "max_perplexity": F.exp(F.col("last_step") * LOG_BIN_WIDTH),
        "kept": F.coalesce(
            F.col("step") <= F.col("last_step"), F.col("step").isNotNull()
        ),
    }
    joined = join_lookup(
        _bin_perplexity(scores),
        materialize(thresholds.drop("n_scores")),
        ["language"],
        "left",
    )
    return joined.withColumns(result_cols).drop("language", "step", "last_step")


def _train_and_score(
    texts: DataFrame,
    trusted: DataFrame,
    order: int,
    wave_entries: int,
    work: WorkFolder,
) -> DataFrame:
    """Train on ``trusted`` and store the perplexity of ``texts`` in ``work``. The much larger model is discarded."""
    with workspace(texts.sparkSession, "model") as model_work:
        model = train_model(trusted, model_work, order, wave_entries=wave_entries)
        return work.store(compute_perplexity(texts, model, wave_entries))


def _score_held_out(
    trusted: DataFrame, order: int, wave_entries: int, work: WorkFolder
) -> DataFrame:
    """Train on half of the texts and return the ``fingerprint`` and ``perplexity`` of the other half."""
    texts = trusted.select(F.xxhash64("text").alias("doc_id"), "text").dropna()
    is_held_out = F.col("doc_id") % 2 == 0
    # Duplicates land in the same split and aggregate under one id, which leaves their per-word perplexity unchanged.
    scores = _train_and_score(
        texts.filter(is_held_out), texts.filter(~is_held_out), order, wave_entries, work
    )
    return scores.select(F.col("doc_id").alias("fingerprint"), "perplexity")


def _bin_perplexity(scores: DataFrame) -> DataFrame:
    return scores.withColumns(
        {
            "language": F.struct("lang"),
            "step": F.ceil(F.log("perplexity") / LOG_BIN_WIDTH),
        }
    )


def _compute_thresholds(
    scores: DataFrame, quantiles: tuple[float, float], margin: float
) -> DataFrame:
    """Return the highest accepted bin (``last_step``) and distinct score count (``n_scores``) per ``language``."""
    # Each task pre-aggregates its rows by bin, and there are only a few thousand bins regardless of corpus size.
    low, high = (
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step)")
        for quantile in quantiles
    )
    max_bin = F.floor(
        high
        + margin * F.greatest(high - low, F.lit(math.log(MIN_SPREAD) / LOG_BIN_WIDTH))
    )
    distinct_scores = (
        _bin_perplexity(scores).select("language", "perplexity", "step").distinct()
    )
    return distinct_scores.groupBy("language").agg(
        max_bin.alias("last_step"), F.count("step").alias("n_scores")
    )


def _count_distinct_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, SPLITTING_BYTES):
        _, offsets = build_shingle_sets(batch["text"], SHINGLE_WORDS)
        yield batch.drop_columns("text").append_column(
            "distinct_runs", pa.array(np.diff(offsets), pa.int64())
        )
