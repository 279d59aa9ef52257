"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed, left to right, into the longest phrases that occur in a language's reference text. The phrase
count times the bits needed to encode a phrase estimates the cross-entropy. The language with the lowest estimate wins.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.functions.columns import typed_lit
from feedwharf.llm.arrays import (
    rebatch_by_bytes,
    strings_to_buffers,
    lengths_to_offsets,
    buffers_to_strings,
)
from feedwharf.llm.frames import get_document_texts
from feedwharf.llm.suffix_automaton import PADDING, SuffixAutomaton

UNDETERMINED = "und"

# Size of the passages sampled for reference texts, and of the windows in which texts are parsed in parallel. Parsing
# restarts in each window, which adds at most one phrase per window for every language.
WINDOW_BYTES = 256
BATCH_BYTES = 2 << 20

# Oversample passages by this factor, since duplicates are dropped.
OVERSAMPLING_FACTOR = 2

# Per-phrase cost in addition to its position in the reference: its length, or a byte missing from the reference.
PHRASE_BITS = 8

LANGUAGE_SCHEMA = "lang string, size bigint, sources array<int>, symbols array<int>, targets array<int>"


class LanguageProfile(NamedTuple):
    name: str
    reference_bytes: int
    automaton: SuffixAutomaton


def train_language_profiles(
    labelled_df: DataFrame, reference_bytes: int = 65_536, max_languages: int = 200
) -> list[LanguageProfile]:
    """Build a suffix automaton per ``lang`` from the ``text`` of labelled rows. ``doc_id`` only seeds the sample.

    Each language's reference text is a sample of at most ``reference_bytes``, drawn uniformly across all of its texts
    and independent of row order. An automaton uses at most 36 bytes per reference byte. Raises ``ConfigurationError``
    if there are more than ``max_languages`` languages. Rows with a null language or no letters are ignored.
    """
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.select(
        "doc_id", F.col("lang").cast("string"), F.col("text").cast("binary")
    )
    bytes_by_lang = dict(
        labelled_df.groupBy("lang")
        .agg(F.sum(F.length("text")))
        .limit(max_languages + 1)
        .collect()
    )
    if len(bytes_by_lang) > max_languages:
        raise ConfigurationError(f"The labels name more than {max_languages} languages")

    def build_profile(passages: pa.Table) -> pa.Table:
        shuffled = passages.sort_by([("draw", "ascending"), ("passage", "ascending")])[
            "passage"
        ].to_pylist()
        normalized, _ = _normalize_texts(
            pa.array([b" ".join(shuffled).decode(errors="ignore")])
        )
        reference = normalized[:reference_bytes].tobytes()
        edges = {
            name: [column]
            for name, column in SuffixAutomaton.of(reference)._asdict().items()
        }
        return pa.table(
            {"lang": passages["lang"][:1], "size": [len(reference)], **edges}
        )

    rates = {
        lang: OVERSAMPLING_FACTOR * reference_bytes / n_bytes
        for lang, n_bytes in bytes_by_lang.items()
    }
    profiles = (
        _sample_passages(labelled_df, rates)
        .groupBy("lang")
        .applyInArrow(build_profile, LANGUAGE_SCHEMA)
        .toArrow()
    )
    return [
        LanguageProfile(
            name.as_py(),
            size.as_py(),
            SuffixAutomaton(*(column.values.to_numpy() for column in edges)),
        )
        for name, size, *edges in zip(*profiles.sort_by("lang").columns)
    ]


def identify_languages(
    docs_df: DataFrame, languages: list[LanguageProfile]
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each document (``doc_id``, ``text``).

    The full text is parsed after lowercasing and removing ASCII digits and punctuation. The score, from 0 to 1, is the
    predicted language's share of the total odds, where each additional phrase halves a language's odds. Ties are broken
    by language name. If the text is null or has no letters, or ``languages`` is empty, the result is ``und`` with score
    0 and null entropy. Null and duplicate ids, extra columns and empty input follow the package conventions.
    """
    schema = "doc_id bigint, lang_pred string, score double, bits_per_byte double"
    return get_document_texts(docs_df).mapInArrow(
        partial(_identify_batches, languages), schema
    )


def _sample_passages(
    labelled_df: DataFrame, sampling_rates: dict[str, float]
) -> DataFrame:
    """Return the distinct passages whose pseudorandom ``draw`` is below their language's sampling rate."""
    starts = F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(WINDOW_BYTES)))
    random_value = F.shiftrightunsigned(F.xxhash64("doc_id", "start"), 11) / 2.0**53
    return (
        labelled_df.withColumn("start", starts)
        .filter(
            random_value
            < F.try_element_at(typed_lit(sampling_rates, "map<string, double>"), "lang")
        )
        .groupBy(
            "lang", F.substring("text", F.col("start"), WINDOW_BYTES).alias("passage")
        )
        .agg(F.min(random_value).alias("draw"))
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad texts, collapsing each run of ASCII non-letters to a space. Return bytes and offsets."""
    data, offsets = strings_to_buffers(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    normalized = np.maximum(data * is_letter, ord(" "))[keep_mask]
    return normalized, offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)


def _build_windows(
    text_bytes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one column per padded window, and the offsets of each text's windows."""
    padding_offsets = lengths_to_offsets(-np.diff(offsets) % WINDOW_BYTES)
    padding = buffers_to_strings(
        np.full(padding_offsets[-1], PADDING, np.uint8), padding_offsets
    )
    padded = pc.binary_join_element_wise(
        buffers_to_strings(text_bytes, offsets),
        padding,
        pa.scalar("", pa.large_string()),
    )
    data, offsets = strings_to_buffers(padded)
    return data.reshape(-1, WINDOW_BYTES).T.copy(), offsets // WINDOW_BYTES


def _identify_batches(
    languages: list[LanguageProfile], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lang_names = pa.array([*(language.name for language in languages), UNDETERMINED])
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        lang_ids = np.full(len(batch), len(languages))
        scores = np.zeros(len(batch))
        entropies = np.zeros(len(batch))
        scorable = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(languages)
        if scorable.any():
            lang_ids[scorable], scores[scorable], entropies[scorable] = (
                _predict_languages(batch["text"].filter(scorable), languages)
            )
        columns = [
            batch["doc_id"],
            lang_names.take(lang_ids),
            pa.array(scores),
            pa.array(entropies, mask=~scorable),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "lang_pred", "score", "bits_per_byte"]
        )


def _predict_languages(
    texts: pa.Array, languages: list[LanguageProfile]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the predicted language index, score and bits per byte for each text."""
    normalized, offsets = _normalize_texts(texts)
    windows, window_offsets = _build_windows(normalized, offsets)
    phrase_counts = [
        np.diff(
            lengths_to_offsets(language.automaton.count_phrases(windows))[
                window_offsets
            ]
        )
        for language in languages
    ]
    phrase_bits = (
        np.log2([language.reference_bytes for language in languages]) + PHRASE_BITS
    )
    total_bits = np.array(phrase_counts) * phrase_bits[:, None]
    min_bits = total_bits.min(axis=0)
    odds = np.exp2((min_bits - total_bits) / phrase_bits.max())
    return total_bits.argmin(axis=0), 1 / odds.sum(axis=0), min_bits / np.diff(offsets)
