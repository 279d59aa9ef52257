"""Compare archive and delimited-text queries, which SQL cannot express, with a pure-Python reference model."""

from functools import cache

import pytest

from feedwharf.queries import sql
from feedwharf.queries.registry import discover_queries
from tests.support.compare import assert_same_rows
from tests.support.documented import get_documented_schema
from tests.support.plain_model import ReferenceModel

QUERIES = discover_queries()
MODELLED_QUERIES = [name for name in QUERIES if hasattr(ReferenceModel, name)]

# Queries with no exact expected output; test_estimates.py checks their error bounds.
APPROXIMATE_QUERIES = {
    "approx_column_profile",
    "approx_key_growth",
    "approx_object_sizes",
    "forecast_feed_volume",
    "limit_files_per_partition",
}

# Queries that require tables or columns missing from the edge-case sample data.
FULL_TABLE_QUERIES = {
    "load_with_partition_columns",
    "migrate_target_schemas",
    "read_csv_with_options",
    "replace_snapshot",
}

get_cached_model = cache(ReferenceModel)


def assert_matches_model(actual, name, input_dir):
    expected = list(getattr(get_cached_model(input_dir), name)())
    assert expected
    assert_same_rows(actual, expected)


class TestOnOddRows:
    @pytest.mark.parametrize(
        "name", [name for name in MODELLED_QUERIES if name not in FULL_TABLE_QUERIES]
    )
    def test_query_matches_reference_model(self, answer, sample_dir, name):
        assert_matches_model(answer(name, sample_dir).rows, name, sample_dir)


class TestOnAllTables:
    @pytest.mark.parametrize("name", MODELLED_QUERIES)
    def test_query_matches_reference_model(self, answer, data_dir, name):
        assert_matches_model(answer(name, data_dir).rows, name, data_dir)
        assert answer(name, data_dir).columns == get_documented_schema(name)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", ["ingest_run_report", "stream_append_staged_files"])
def test_query_matches_reference_model_without_broadcast_joins(spark, sample_dir, name):
    assert_matches_model(QUERIES[name](spark, sample_dir), name, sample_dir)


def test_every_query_has_test_coverage():
    assert {*sql.load_statements(), *MODELLED_QUERIES, *APPROXIMATE_QUERIES} == set(
        QUERIES
    )
