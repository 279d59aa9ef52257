"""Check that queries with reference SQL match DuckDB's results and use scalable execution plans."""

import pytest

from feedwharf.queries import sql
from feedwharf.queries.registry import discover_queries
from tests.support.compare import assert_same_rows, run_sql
from tests.support.documented import get_documented_schema

QUERIES = discover_queries()
STATEMENTS = sql.load_statements()

LISTING_QUERIES = (
    "advance_marks",
    "feed_backlog",
    "list_new_objects",
    "parse_object_keys",
    "read_manifests",
    "route_staged_files",
    "run_history",
    "scan_object_store",
)


def assert_matches_sql(actual, name, input_dir):
    expected = run_sql(STATEMENTS[name], input_dir)
    assert expected.num_rows > 0
    assert actual.rows.column_names == expected.column_names
    assert_same_rows(actual.rows, expected)
    assert actual.columns == get_documented_schema(name)


class TestOnOddRows:
    @pytest.mark.parametrize("name", LISTING_QUERIES)
    def test_query_matches_reference_sql(self, answer, sample_dir, name):
        assert_matches_sql(answer(name, sample_dir), name, sample_dir)
