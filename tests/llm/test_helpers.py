"""Tests for the helpers shared by all corpus operators. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwharf.llm.arrays import rebatch_by_bytes
from feedwharf.llm.components import connected_components, summarize_edges
from feedwharf.llm.frames import get_document_texts, workspace
from feedwharf.llm.words import build_shingle_sets, split_words
from tests.llm.support import brute_force_components
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, get_physical_plan

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\0",
    "\xa0",
    "12345678",
    "x" * 30,
    " ",
    "\t",
    "\r\n",
    "\x0b",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(texts=TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    words = [word for text in texts for word in text.encode().split()]
    assert np.diff(actual.offsets).tolist() == [
        len(text.encode().split()) for text in texts
    ]
    assert (
        len(set(zip(words, actual.hashes, strict=True)))
        == len(set(words))
        == len(set(actual.hashes))
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(texts=TEXTS, size=st.integers(1, 3))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, size):
    tokens, offsets = build_shingle_sets(pa.array(texts, pa.string()), size)
    actual = [set(tokens[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    tokenized = [text.encode().split() for text in texts]
    expected = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_rebatch_by_bytes_preserves_all_rows():
    texts = ["x" * size for size in (2, 2, 2, 500, 0, 42, 42, 42, 2)]
    batches = [
        pa.record_batch({"text": texts[start : start + 2]})
        for start in range(0, len(texts), 2)
    ]
    assert [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 100)] == [
        texts[:4],
        texts[4:7],
        texts[7:],
    ]


def test_get_document_texts_drops_null_ids_and_deduplicates(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, None), (3, None), (None, "c")]
    assert_same_rows(
        get_document_texts(create_df(spark, rows, "doc_id int, text string")),
        [(1, "a"), (2, "b"), (3, "")],
    )
    assert "Exchange" not in get_physical_plan(
        get_document_texts(create_df(spark, rows[-3:], "doc_id int, text string"))
    )


@pytest.mark.parametrize("seed", range(5))
def test_summarize_edges_reduces_adjacency_matrix_to_components(seed):
    rng = np.random.default_rng(seed)
    adjacency = np.triu(rng.random((40, 40)) < 0.04, 1)
    ids = rng.permutation(40)
    copies = np.ones(40, int)
    expected = brute_force_components(
        dict(zip(ids, range(40))), lambda row, column: adjacency[row, column]
    )
    actual = {
        node: (anchor, n_links)
        for node, anchor, n_links in summarize_edges(
            adjacency, (ids, ids), (copies, copies)
        )
    }
    assert actual == {node: summary for node, summary in expected.items() if summary[1]}


def test_connected_components_of_long_paths_and_star_graph(spark, no_broadcasts):
    shuffled = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *((n, n + 1) for n in range(-5, 25)),
        *zip(shuffled, shuffled[1:]),
        *((999, n) for n in range(200, 500)),
    ]
    expected = (
        {n: -5 for n in range(-4, 26)}
        | {n: 100 for n in range(101, 130)}
        | {n: 200 for n in range(201, 500)}
    )
    with workspace(spark, "test") as work:
        result_df = connected_components(
            create_df(spark, [*edges, (7000, 7000)], "node bigint, anchor bigint"), work
        )
        assert_same_rows(result_df, [*expected.items(), (999, 200)])
