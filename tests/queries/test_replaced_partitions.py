"""Check that streaming partition overwrites write files from tasks and delete none. All test data is synthetic."""

from feedwharf.streaming.ingest import ArchiveStream
from tests.support.builders import (
    TABLE_SPECS,
    list_parquet_files,
    make_feed_config,
    feeds,
    create_df,
    make_raw_key,
    make_zip,
)
from tests.support.compare import assert_same_rows
from tests.support.executed import executed_plans


def test_later_micro_batch_overwrites_partitions_in_tasks(spark, lake, run):
    stream = ArchiveStream(feeds(spark, make_feed_config("a")), TABLE_SPECS, lake, run)
    with executed_plans(spark) as plans:
        for batch_id, day in enumerate(["20240730", "20240731"]):
            archive = make_raw_key("a", day), make_zip(
                (f"{day}Items.csv", f"h\n{batch_id},x")
            )
            stream.load_batch(
                create_df(spark, [archive], "object_key string, content binary"),
                batch_id,
            )
    assert not [plan for plan in plans if f"Arguments: file:{lake.tables}/" in plan]
    assert_same_rows(
        stream.tables.read("items").select("source", "item_key"), [("a", 1)]
    )
    assert (
        len(list_parquet_files(lake.tables))
        == len(list_parquet_files(f"{lake.tables}.replaced/items"))
        == 1
    )
