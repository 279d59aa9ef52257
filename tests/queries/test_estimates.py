"""Check approximate queries against exact results, within their error bounds."""

from collections import defaultdict

from feedwharf.queries import listing, sql, staged, tables
from tests.support.compare import collect_rows, run_sql
from tests.support.plain_model import ReferenceModel


def compute_exact_rows(statement: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(sql.expand_sql(statement), data_dir))


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 3)


def test_column_profile_is_exact_except_for_distinct_counts(
    spark, data_dir, sample_dir
):
    for input_dir in (data_dir, sample_dir):
        actual = {
            row[:-1]: row[-1]
            for row in collect_rows(staged.approx_column_profile(spark, input_dir))
        }
        expected = {
            row[:-1]: row[-1]
            for row in ReferenceModel(input_dir).exact_column_profile()
        }
        assert actual.keys() == expected.keys()
        assert all(
            is_close(actual[column], exact_count)
            for column, exact_count in expected.items()
        )
        assert all(
            actual[column] == 0
            for column, exact_count in expected.items()
            if exact_count == 0
        )


def test_object_size_percentile_rank_error_is_within_one_percent(spark, data_dir):
    statement = """SELECT database_name, feed_name, list(size_bytes ORDER BY size_bytes)
        FROM objects WHERE size_bytes > 0 GROUP BY ALL"""
    expected = {
        (database, feed): sizes
        for database, feed, sizes in compute_exact_rows(statement, data_dir)
    }
    actual = collect_rows(listing.approx_object_sizes(spark, data_dir))
    assert len(actual) == len(expected)
    for database, feed, count, *percentiles, max_size in actual:
        sizes = expected[database, feed]
        assert (count, max_size) == (len(sizes), sizes[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = [rank for rank, size in enumerate(sizes, 1) if size == value]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_forecast_outperforms_per_feed_mean_baseline_on_holdout_days(spark, data_dir):
    statement = """SELECT source, ingest_ds, count(*)
        FROM objects JOIN feeds USING (database_name, feed_name) GROUP BY ALL"""
    volumes = defaultdict(
        int,
        {
            (source, day): count
            for source, day, count in compute_exact_rows(statement, data_dir)
        },
    )
    model_error = baseline_error = 0.0
    for source, day, actual, predicted in collect_rows(
        listing.forecast_feed_volume(spark, data_dir)
    ):
        assert actual == volumes[source, day]
        assert predicted >= 0
        model_error += abs(predicted - actual)
        baseline_error += abs(
            sum(
                volumes[source, str(training_day)]
                for training_day in range(20240718, 20240729)
            )
            / 11
            - actual
        )
    assert 0 < model_error <= 0.9 * baseline_error
