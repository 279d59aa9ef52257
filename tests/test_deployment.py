from pathlib import Path

import pytest

from feedwharf.deployment import Deployment
from feedwharf.errors import ConfigurationError
from tests.support.builders import TABLE_CONFIGS, configs, make_feed_config
from tests.support.compare import assert_same_rows

DEPLOYMENT_CONFIG = {
    "raw": "raw",
    "lake": "lake",
    "database": "retail",
    "feeds": [make_feed_config("a")],
    "tables": TABLE_CONFIGS,
}


def test_example_deployment_is_valid(spark):
    deployment = Deployment.from_file(
        str(Path(__file__).parents[1] / "examples" / "deployment.json")
    )
    assert list(deployment.specs) == ["retail_prices", "sites"]
    configs_df = deployment.feed_configs(spark).select(
        "source", "active", "file_format", "max_objects"
    )
    assert_same_rows(configs_df, [("north", True, "csv", "5000")])


def test_loads_feed_configs_from_parquet(spark, tmp_path):
    configs(spark, make_feed_config("a")).write.parquet(str(tmp_path / "feeds"))
    deployment = Deployment.from_document(
        {**DEPLOYMENT_CONFIG, "feeds": str(tmp_path / "feeds")}
    )
    assert_same_rows(
        deployment.feed_configs(spark),
        Deployment.from_document(DEPLOYMENT_CONFIG).feed_configs(spark),
    )


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"feeds": [make_feed_config("a", ingest_ds=None)]}, "ingest_ds"),
        ({"feeds": [make_feed_config("a", max_day=3)]}, "max_day"),
        ({"feeds": [make_feed_config("a"), make_feed_config("a")]}, "Several feeds"),
        ({"tables": [{"table_name": "items"}]}, "source_schema"),
    ],
)
def test_invalid_config_raises_descriptive_error(changes, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        Deployment.from_document({**DEPLOYMENT_CONFIG, **changes})
