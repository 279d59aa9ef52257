"""Tests for language identification by cross-parsing, using synthetic languages."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwharf.errors import ConfigurationError
from feedwharf.llm.language_id import identify_languages, train_language_profiles
from feedwharf.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    SYLLABLES,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = "doc_id bigint, text string, lang string"


def brute_force_phrase_count(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


def sample(seed, docs_per_language, n_words):
    rng = random.Random(seed)
    return [
        (n, " ".join(generate_words(rng, n_words, lang)), lang)
        for n, lang in enumerate(docs_per_language * list(SYLLABLES))
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [
        (-1, None, "aa"),
        (-2, "123", "digits"),
        (-3, "tari", None),
        (-4, "q", "tiny"),
        (-4, "q", "tiny"),
    ]
    return with_conflicting_columns(
        create_df(spark, [*sample(1, 30, 200), *edge_cases], SCHEMA)
    )


@pytest.fixture(scope="module")
def languages(labelled):
    return train_language_profiles(labelled, reference_bytes=5000)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    reference=st.text("abc", max_size=40),
    texts=st.lists(st.text("abcd", max_size=20), min_size=1, max_size=4),
)
def test_suffix_automaton_finds_longest_matches(reference, texts):
    columns = np.array(
        [list(text.encode().ljust(20, b"\0")) for text in texts], np.uint8
    ).T
    phrase_counts = SuffixAutomaton.of(reference.encode()).count_phrases(columns)
    assert phrase_counts.tolist() == [
        brute_force_phrase_count(text, reference) for text in texts
    ]


def test_profiles_are_bounded_and_independent_of_row_order(labelled, languages):
    assert [profile[:2] for profile in languages] == [
        ("aa", 5000),
        ("bb", 5000),
        ("cc", 5000),
        ("tiny", 3),
    ]
    retrained = train_language_profiles(labelled.repartition(5), reference_bytes=5000)
    assert all(
        np.array_equal(left.automaton, right.automaton)
        for left, right in zip(languages, retrained, strict=True)
    )
    with pytest.raises(ConfigurationError):
        train_language_profiles(labelled, max_languages=3)


def test_held_out_texts_are_all_identified(spark, languages):
    held_out = sample(2, 50, 8)
    result_df = identify_languages(create_df(spark, held_out, SCHEMA), languages)
    assert_same_rows(
        result_df.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in held_out],
    )
    assert result_df.filter("score NOT BETWEEN 0.9 AND 1").isEmpty()
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_texts(spark, languages):
    rng = random.Random(3)
    mixed_language_text = " ".join(
        generate_words(rng, 20_000, "aa") + generate_words(rng, 60_000, "bb")
    )
    texts = {
        1: None,
        2: "",
        3: "12 € !?",
        4: "ЖИКО,\0 ВАНЫ!! 7",
        5: "жико ваны",
        6: mixed_language_text,
    }
    docs = make_documents(spark, texts)
    predictions = {
        doc_id: rest
        for doc_id, *rest in collect_rows(
            identify_languages(docs.union(docs), languages)
        )
    }
    assert predictions[1] == predictions[2] == predictions[3] == ["und", 0, None]
    assert predictions[4] == predictions[5]
    assert (predictions[5][0], predictions[6][0]) == ("cc", "bb")


def test_ties_split_probability_and_resolve_alphabetically(spark):
    identical_profiles = train_language_profiles(
        create_df(spark, [(1, "tari mone", "y"), (2, "tari mone", "x")], SCHEMA)
    )
    assert_same_rows(
        identify_languages(make_documents(spark, {1: "mone"}), identical_profiles).drop(
            "bits_per_byte"
        ),
        [(1, "x", 0.5)],
    )


def test_handles_empty_training_data_and_empty_input(spark, languages):
    assert train_language_profiles(create_df(spark, [], SCHEMA)) == []
    assert_same_rows(
        identify_languages(make_documents(spark, {1: "tari"}), []),
        [(1, "und", 0, None)],
    )
    assert identify_languages(make_documents(spark, {}), languages).count() == 0
