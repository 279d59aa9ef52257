"""Check that files stored as table rows are filtered before the shuffle, even if the key list cannot be broadcast."""

import re

import pytest

from feedwharf.queries import inputs
from feedwharf.queries.registry import discover_queries
from tests.support.compare import assert_same_rows
from tests.support.executed import executed_plans
from tests.support.plain_model import ReferenceModel


def find_nodes_with_content(plan: str, node_type: str) -> list[str]:
    """Return the IDs of executed plan nodes of the given type whose input includes a ``content`` column."""
    final_plan = re.split(r"== Initial Plan ==|\n\n", plan)[0]
    node_ids = re.findall(
        rf"^\((\d+)\) {node_type}\b.*\nInput .*\bcontent#", plan, re.MULTILINE
    )
    return [node_id for node_id in node_ids if f"({node_id})" in final_plan]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name", ["daily_ingest", "expand_archives", "load_staged_tables"]
)
def test_files_are_filtered_before_single_shuffle_and_never_sorted(
    spark, sample_dir, monkeypatch, name
):
    # Disable scan repartitioning, which only applies to tables too small for Spark to split.
    monkeypatch.setattr(inputs, "spread_scan", lambda scan, *columns: scan)
    with executed_plans(spark) as plans:
        assert_same_rows(
            discover_queries()[name](spark, sample_dir),
            getattr(ReferenceModel(sample_dir), name)(),
        )
    (shuffle_plan,) = [
        plan for plan in plans if find_nodes_with_content(plan, "Exchange")
    ]
    (exchange_id,) = find_nodes_with_content(shuffle_plan, "Exchange")
    # Node IDs increase from the scans up, so the join must have a lower ID than the exchange.
    assert int(
        re.search(
            r"^\((\d+)\) BroadcastHashJoin.*\n(.+\n)*?.*_bits#",
            shuffle_plan,
            re.MULTILINE,
        )[1]
    ) < int(exchange_id)
    assert not [plan for plan in plans if find_nodes_with_content(plan, "Sort")]
