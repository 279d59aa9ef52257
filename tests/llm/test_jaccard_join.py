"""The Jaccard join finds exactly the same edges as an all-pairs comparison. All text is synthetic."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from feedwharf.errors import ConfigurationError
from feedwharf.llm import jaccard_join
from feedwharf.llm.jaccard_join import cluster_by_jaccard
from tests.llm.support import brute_force_components, make_documents, generate_words
from tests.support.compare import assert_same_rows


def brute_force_jaccard_join(texts, threshold_percent=80, shingle_size=5):
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingle_sets = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for doc_id, words in words_by_doc.items()
    }
    components = brute_force_components(
        shingle_sets,
        lambda a, b: a and 100 * len(a & b) >= threshold_percent * len(a | b),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), *components[doc_id]) for doc_id in texts
    ]


def generate_near_duplicates(seed):
    """Generate chains of incrementally edited texts, one large cluster, and texts dominated by a shared passage."""
    rng, texts = random.Random(seed), []
    for _ in range(12):
        words = generate_words(rng, rng.randint(20, 120))
        for _ in range(rng.randint(1, 8)):
            words = [*words, *generate_words(rng, rng.randint(0, 3))]
            words[rng.randrange(len(words))] = "changed"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    base = generate_words(rng, 85)
    passage = generate_words(rng, 60)
    texts += [
        " ".join([*base[:i], f"own{i}", *base[i + 1 :]]) for i in range(len(base))
    ]
    texts += [
        " ".join(passage + generate_words(rng, rng.randint(1, 25))) for _ in range(60)
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


def test_handles_edge_case_texts_and_exact_threshold(spark):
    numbers = [str(n) for n in range(200_000)]
    texts = {
        1: None,
        2: "",
        3: " \t\n",
        4: "Two words",
        5: "two\x0b\x0cWORDS ",
        6: "two\xa0words",
        7: "É",
        8: "é",
        9: "a b c d e f g h",
        10: "a b c d e f g h i",
        11: "z b c d e f g h",
        12: "la " * 5,
        13: "la " * 500,
        14: "la " * 4,
        2**62: " ".join(numbers),
        -(2**62): " ".join(numbers[30_000:]),
    }
    expected = brute_force_jaccard_join(texts)
    assert {
        (10, 5, 9, 1),
        (11, 4, 11, 0),
        (2, 0, 2, 0),
        (2**62, 199_996, -(2**62), 1),
    } <= set(expected)
    docs = make_documents(spark, texts)
    assert_same_rows(
        cluster_by_jaccard(
            docs.union(docs.filter("doc_id IN (1, 9)")), count_links=True
        ),
        expected,
    )


def test_near_duplicate_clusters_match_brute_force(spark):
    texts = generate_near_duplicates(1)
    assert_same_rows(
        cluster_by_jaccard(make_documents(spark, texts).coalesce(1), count_links=True),
        brute_force_jaccard_join(texts),
    )


def test_small_groups_and_shards_without_broadcasts_match_brute_force(
    spark, monkeypatch, no_broadcasts, all_partitions
):
    for name, size in {
        "GROUP_MEMBERS": 4,
        "SHARD_TOKENS": 500,
        "DEALING_BYTES": 2000,
        "PRODUCT_TOKENS": 16,
    }.items():
        monkeypatch.setattr(jaccard_join, name, size)
    texts = generate_near_duplicates(2)
    assert_same_rows(
        cluster_by_jaccard(make_documents(spark, texts), 0.87, 3, count_links=True),
        brute_force_jaccard_join(texts, 87, 3),
    )


def test_components_are_unchanged_without_link_counting(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 2)
    monkeypatch.setattr(jaccard_join, "MOST_PAIRED_GROUPS", 1)
    texts = generate_near_duplicates(3)
    expected = [row[:3] for row in brute_force_jaccard_join(texts)]
    assert_same_rows(cluster_by_jaccard(make_documents(spark, texts)), expected)


def test_large_cluster_needs_few_comparisons_per_group(spark, monkeypatch):
    original_compare = jaccard_join._compare
    comparison_counts = []

    def spy_compare(groups, pairs, ratio):
        comparison_counts.append((groups.count(), pairs.count()))
        return original_compare(groups, pairs, ratio)

    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 4)
    monkeypatch.setattr(jaccard_join, "_compare", spy_compare)
    base = generate_words(random.Random(4), 200)
    texts = {
        n: " ".join([*base[: n % 200], f"own{n}", *base[n % 200 :]])
        for n in range(2000)
    }
    assert (
        cluster_by_jaccard(make_documents(spark, texts))
        .filter("component_id = 0")
        .count()
        == 2000
    )
    assert all(
        n_groups > 400 and n_pairs < 5 * n_groups
        for n_groups, n_pairs in comparison_counts
    )


def test_documents_outside_large_cluster_are_compared_only_once(spark, monkeypatch):
    original_compare = jaccard_join._compare
    unrelated_doc_counts = []

    def spy_compare(groups, pairs, ratio):
        unrelated_doc_counts.append(
            groups.selectExpr("explode(nodes) AS node").filter("node < 0").count()
        )
        return original_compare(groups, pairs, ratio)

    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 4)
    monkeypatch.setattr(jaccard_join, "_compare", spy_compare)
    rng = random.Random(5)
    base = " ".join(generate_words(rng, 80))
    pair_texts = [" ".join(generate_words(rng, 80)) for _ in range(20)]
    texts = {
        n: f"{base if n >= 0 else pair_texts[n % 20]} own{n}" for n in range(-40, 200)
    }
    assert_same_rows(
        cluster_by_jaccard(make_documents(spark, texts)),
        [row[:3] for row in brute_force_jaccard_join(texts)],
    )
    assert unrelated_doc_counts == [0, 40]


def test_group_is_pruned_unless_upper_bound_reaches_threshold():
    def make_group(first_node, *token_sets):
        members = [
            {"node": first_node + n, "size": 10, "copies": 1, "tokens": tokens}
            for n, tokens in enumerate(token_sets)
        ]
        return jaccard_join._Group(
            pa.array([jaccard_join._encode_group(pa.array(members))])[0]
        )

    query = make_group(1, list(range(10)))
    threshold = Fraction(4, 5)
    assert (
        jaccard_join._links(query, make_group(5, list(range(3, 13))), threshold) is None
    )
    assert (
        len(
            jaccard_join._links(
                query, make_group(5, list(range(-5, 5)), list(range(5, 15))), threshold
            )
        )
        == 0
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    result_df = cluster_by_jaccard(make_documents(spark, {}))
    assert (result_df.count(), result_df.columns) == (
        0,
        ["doc_id", "n_shingles", "component_id"],
    )
    with pytest.raises(ConfigurationError):
        cluster_by_jaccard(make_documents(spark, {}), threshold=0)
