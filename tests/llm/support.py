"""Synthetic text generators and brute-force reference implementations for the operator tests."""

import random
from collections import Counter
from collections.abc import Callable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.builders import create_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ri mo ne sa lu ka pi".split(),
    "bb": "sch ung ver eit gö rz ack ül".split(),
    "cc": "жи ко ва ны ст ро ле ду".split(),
}

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """anchor bucket cell component_id copies count fingerprint host id kept n_links name node place position
    score seed shard site size step tokens weight words""".split()


def generate_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]


def make_documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, texts.items(), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.create_map(F.lit("x"), F.lit(1))
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def brute_force_components(
    items: Mapping[int, object], has_edge: Callable[..., bool]
) -> dict[int, tuple[int, int]]:
    """Map each ID to its connected component ID (the smallest reachable ID) and degree by comparing all pairs."""
    components, degrees = {key: key for key in items}, Counter()
    for left, right in combinations(items, 2):
        if has_edge(items[left], items[right]):
            degrees.update((left, right))
            min_label, max_label = sorted((components[left], components[right]))
            if min_label != max_label:
                components = {
                    key: min_label if label == max_label else label
                    for key, label in components.items()
                }
    return {key: (components[key], degrees[key]) for key in items}
