import random

from feedwharf.operators.chains import trace_paths
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows


def resolve_expected_chain(links: dict, node: int) -> tuple:
    path = [node]
    while (link := links[path[-1]]) in links:
        if link in path:
            return node, "cycle", None, None, None
        path.append(link)
    if link is not None:
        return node, "dangling", path[-1], len(path) - 1, None
    return node, "ok", path[-1], len(path) - 1, "/".join(map(str, reversed(path)))


def assert_chains_match_reference(spark, links: dict) -> None:
    result_df = trace_paths(
        create_df(spark, links.items(), "node bigint, link bigint")
    ).drop("link")
    assert_same_rows(result_df, [resolve_expected_chain(links, node) for node in links])


def make_edge_case_links() -> dict:
    """Return random links plus a self-loop, a cycle with an incoming link, and a chain with a dangling reference."""
    rng = random.Random(4)
    links = {
        node: None if rng.random() < 0.2 else rng.randrange(66) for node in range(60)
    }
    return links | {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
        104: 101,
        105: 106,
        106: 999,
    }


def test_resolves_cycles_dangling_links_and_multi_pass_chains(spark):
    assert_chains_match_reference(
        spark,
        make_edge_case_links()
        | {1000: None}
        | {node: node - 1 for node in range(1001, 1150)},
    )


def test_resolves_chains_without_broadcast_joins(spark, no_broadcasts):
    assert_chains_match_reference(spark, make_edge_case_links())


def test_handles_cycle_only_and_empty_graphs(spark):
    assert_chains_match_reference(spark, {1: 2, 2: 1})
    assert_chains_match_reference(spark, {})
