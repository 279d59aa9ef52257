"""The sharded model matches a reference model, and its thresholds reject low-quality text. All text is synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from feedwharf.llm import kneser_ney, parcels, perplexity
from feedwharf.llm.frames import get_document_texts, workspace
from feedwharf.llm.kneser_ney import FALLBACK_DISCOUNTS, estimate_discounts, train_model
from feedwharf.llm.quality import score_quality, apply_language_thresholds
from tests.llm.support import make_documents, generate_words, with_conflicting_columns
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.executed import executed_plans

SCHEMA = "doc_id bigint, text string, lang string"
START = "the start"
END = "the end"
UNSEEN = "an unseen word"


class TextbookModel:
    """Recursive, dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, min_count):
        self.vocabulary = {
            END,
            UNSEEN,
            *(word for text in texts for word in text.split()),
        }
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        for length in range(order, 0, -1):
            discounts = estimate_discounts(
                *(list(counts.values()).count(count) for count in (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                is_pruned = length == order and count < min_count
                self.followers[ngram[:-1]][ngram[-1]] = count, (
                    count if is_pruned else discounts[min(count, 3) - 1]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = [*[START] * (self.order - 1), *text.split(), END] if text else []
        return [
            tuple(words[i : i + self.order]) for i in range(len(words) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.vocabulary)
        if not (followers := self.followers[ngram[:-1]]):
            return self.probability(ngram[1:])
        total, backoff_mass = map(sum, zip(*followers.values()))
        count, discount = followers.get(ngram[-1], (0, 0))
        return (count - discount + backoff_mass * self.probability(ngram[1:])) / total

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize(("order", "min_count"), [(1, 1), (3, 1), (3, 2), (4, 1)])
def test_sharded_scores_match_reference_model(spark, monkeypatch, order, min_count):
    monkeypatch.setattr(perplexity, "HEAD_GRAMS", 300)
    monkeypatch.setattr(perplexity, "DEALING_BYTES", 500)
    rng = random.Random(order)
    texts = {n: " ".join(generate_words(rng, rng.randint(0, 120))) for n in range(100)}
    train_texts = {n: text for n, text in texts.items() if n < 70}
    texts |= {-1: "", -2: "ta", -3: "NEVER!! seen### before", -4: "ta ri " * 300}

    with workspace(spark, "test") as work:
        model = train_model(
            make_documents(spark, train_texts), work, order, min_count=min_count
        )
        actual = collect_rows(
            perplexity.compute_perplexity(
                get_document_texts(make_documents(spark, texts)), model
            )
        )
    reference = TextbookModel(train_texts.values(), order, min_count)
    assert model.vocabulary_size == len(reference.vocabulary)
    assert {doc_id: n_words for doc_id, n_words, _ in actual} == {
        n: len(text.split()) for n, text in texts.items()
    }
    expected = {
        doc_id: reference.perplexity(text) for doc_id, text in texts.items() if text
    }
    assert {
        doc_id: value for doc_id, _, value in actual if value is not None
    } == pytest.approx(expected, rel=1e-5)

    context = reference.grams(texts[-4])[5][:-1]
    assert sum(
        reference.probability((*context, word)) for word in reference.vocabulary
    ) == pytest.approx(1)


def test_every_training_word_and_ngram_is_counted_separately(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "HEAD_GRAMS", 300)
    words = [f"w{n}" for n in range(70_000)]
    train_texts = {
        1: " ".join(words),
        2: " ".join(reversed(words)),
        3: "said only once",
    }
    texts = {1: "w5 w6 w7", 2: "w5 w60000 w7", 3: "x5 x6 x7", 4: "said only once"}
    with workspace(spark, "test") as work:
        model = train_model(make_documents(spark, train_texts), work)
        actual = dict(
            collect_rows(
                perplexity.compute_perplexity(
                    get_document_texts(make_documents(spark, texts)), model
                ).drop("n_words")
            )
        )
    assert actual[1] < actual[2] < actual[3]
    reference = TextbookModel(train_texts.values(), 3, 1)
    assert actual == pytest.approx(
        {doc_id: reference.perplexity(text) for doc_id, text in texts.items()}, rel=1e-5
    )


@pytest.mark.parametrize(("frequent", "min_count"), [(1, 1), (20, 2)])
def test_multi_pass_shuffle_scores_match_reference_model(
    spark, monkeypatch, frequent, min_count
):
    monkeypatch.setattr(perplexity, "HEAD_GRAMS", 300)
    monkeypatch.setattr(kneser_ney, "FREQUENT_GRAMS", frequent)
    monkeypatch.setattr(parcels, "LEAST_WAVE_ENTRIES", 2000)
    rng = random.Random(frequent)
    texts = {n: " ".join(generate_words(rng, rng.randint(1, 160))) for n in range(100)}
    train_texts = {n: text for n, text in texts.items() if n < 70}

    with executed_plans(spark) as plans, workspace(spark, "test") as work:
        model = train_model(
            make_documents(spark, train_texts), work, min_count=min_count
        )
        actual = collect_rows(
            perplexity.compute_perplexity(
                get_document_texts(make_documents(spark, texts)), model
            )
        )
    assert len([plan for plan in plans if "_answer(" in plan]) == parcels.MOST_WAVES
    assert not [plan for plan in plans if "SortMergeJoin" in plan]
    reference = TextbookModel(train_texts.values(), 3, min_count)
    assert {doc_id: n_words for doc_id, n_words, _ in actual} == {
        n: len(text.split()) for n, text in texts.items()
    }
    expected = {doc_id: reference.perplexity(text) for doc_id, text in texts.items()}
    assert {doc_id: value for doc_id, _, value in actual} == pytest.approx(
        expected, rel=1e-5
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(100, 50, 30, 15) == pytest.approx((0.5, 1.1, 2.0))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(1, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_rejects_low_quality_text_and_keeps_held_out_prose(spark):
    rng = random.Random(5)
    clean = [
        (n, " ".join(generate_words(rng, 150, lang)), lang)
        for n, lang in enumerate(100 * ["aa", "cc"])
    ]
    clean.append((500, " ".join(generate_words(rng, 100_000)), "aa"))
    # Deliberately corrupted test documents.
    low_quality = [
        (-1, "!! ".join(generate_words(rng, 100)).upper(), "aa"),
        (-2, " | ".join(generate_words(rng, 100, "cc")), "cc"),
        (-3, "### ".join(generate_words(rng, 100)), "aa"),
        (-4, None, "aa"),
        (-5, " ", None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*clean, *low_quality, clean[99], (None, "ta", "aa")], SCHEMA)
    )
    result_df = score_quality(
        docs, docs.filter("doc_id BETWEEN 0 AND 59 OR doc_id = -4")
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"),
        [(row[0], row[0] >= 0) for row in clean + low_quality],
    )


def test_high_spam_volume_does_not_inflate_threshold(spark):
    rng = random.Random(7)
    clean = [
        (n, " ".join(generate_words(rng, 150, lang)), lang)
        for n, lang in enumerate(100 * ["aa", "cc"])
    ]
    clean += [
        (n, " ".join(generate_words(rng, 150)), "untrusted") for n in range(200, 300)
    ]
    # Synthetic spam makes up a third of the documents in two languages and three quarters in another.
    langs = 50 * ["aa", "untrusted"] + 300 * ["cc"]
    spam = [
        (-n, "!! ".join(generate_words(rng, 40 + n)).upper(), lang)
        for n, lang in enumerate(langs, 1)
    ]
    docs = create_df(spark, clean + spam, SCHEMA)
    result_df = score_quality(
        docs, docs.filter("doc_id BETWEEN 0 AND 59").select("text")
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"),
        [(row[0], row[0] >= 0) for row in clean + spam],
    )


def test_rejects_repetitive_text_regardless_of_perplexity(spark):
    rng = random.Random(6)
    line = generate_words(rng, 12)
    texts = {
        1: generate_words(rng, 300),
        2: [*line, *generate_words(rng, 60), *line],
        3: ["ta"],
        4: 4 * ["ta"],
        -1: 5 * ["ta"],
        -2: 8 * line,
        -3: 20_000 * line,
    }
    docs = create_df(
        spark,
        [
            *((doc_id, " ".join(words), None) for doc_id, words in texts.items()),
            (0, None, None),
        ],
        SCHEMA,
    )
    result_df = score_quality(docs, create_df(spark, [], SCHEMA))
    assert_same_rows(
        result_df.select("doc_id", "kept"),
        [(doc_id, doc_id > 0) for doc_id in (0, *texts)],
    )

    trigrams_by_doc = {
        doc_id: list(zip(words, words[1:], words[2:])) or [words[0]]
        for doc_id, words in texts.items()
    }
    expected = {
        doc_id: 1 - len(set(trigrams)) / len(trigrams)
        for doc_id, trigrams in trigrams_by_doc.items()
    }
    assert dict(
        collect_rows(result_df.select("doc_id", "repeated_share").dropna())
    ) == pytest.approx(expected, abs=1e-6)


def test_quantiles_are_per_language_and_ties_are_treated_equally(spark, no_broadcasts):
    rows = [
        (lang, scale * value)
        for lang, scale in (("aa", 1.0), (None, 100.0))
        for value in (2, 4, 8, 8, 15, 17)
    ]
    scores_df = create_df(
        spark, [*rows, ("aa", None)], "lang string, perplexity double"
    )
    assert collect_sorted_values(
        apply_language_thresholds(scores_df, (0.5, 0.5), 0).filter("kept"), "perplexity"
    ) == [
        *(2, 4, 8, 8),
        *(200, 400, 800, 800),
    ]
    rejected_df = (
        apply_language_thresholds(scores_df, (0.3, 0.5), 1)
        .filter("NOT kept")
        .select("perplexity")
    )
    assert_same_rows(rejected_df, [(17,), (1700,), (None,)])


def test_duplicates_and_near_duplicates_do_not_tighten_threshold(spark):
    typical_scores = [100.0 + n for n in range(100)]
    rows = [("copies", value) for value in [*typical_scores, 9000.0, *[2.0] * 120]]
    rows += [
        ("near", value)
        for value in [*typical_scores, 9000.0, *(150 + n / 1000 for n in range(200))]
    ]
    result_df = apply_language_thresholds(
        create_df(spark, rows, "lang string, perplexity double"), (0.5, 0.75), 5
    )
    assert collect_sorted_values(result_df.filter("NOT kept"), "perplexity") == [
        9000,
        9000,
    ]


def test_handles_empty_training_data_and_empty_input(spark):
    docs = create_df(spark, [(1, "ta ri", "aa"), (2, "X!!", "aa")], SCHEMA)
    empty_df = create_df(spark, [], SCHEMA)
    assert collect_sorted_values(score_quality(docs, empty_df), "kept") == [True, True]
    assert score_quality(empty_df, empty_df).count() == 0
