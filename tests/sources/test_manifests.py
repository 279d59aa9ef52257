import json

from feedwharf.sources import manifests
from feedwharf.sources.object_store import ObjectStore
from tests.support.builders import create_df, write_files
from tests.support.compare import assert_same_rows, collect_sorted_values

# Intentionally malformed test data.
INVALID_MANIFEST_BODIES = [
    "",
    "null",
    "{}",
    '["a"]',
    '[{"keys": ["a"]}]',
    '{"keys": ["a", "b"',
    '{"keys": ["a"]',
    '{"keys": ["a"]} and more',
    '{"keys": ["a"]}]',
    '{"keys": ["a"]}, {"keys": ["b"]}',
    '{"keys": "a"}',
    '{"keys": null}',
    '{"keys": ["a", 1]}',
    '{"keys": ["a", null]}',
    '{"keys": [["a"]]}',
    '{"KEYS": ["a"]}',
    "{'keys': ['a']}",
]


def parse_manifest_entries(spark, bodies):
    return manifests.explode_manifests(
        create_df(spark, zip(bodies, bodies), "manifest_key string, body string")
    )


def test_preserves_key_order_and_duplicates(spark):
    populated = ' {"other": 1, "keys": ["b", "\\u00e9\\/", "b"]}\n'
    empty = '{"keys": []}'
    expected = [
        (populated, 1, "b", 3, True),
        (populated, 2, "é/", 3, True),
        (populated, 3, "b", 3, True),
        (empty, 0, None, 0, True),
    ]
    assert_same_rows(parse_manifest_entries(spark, [populated, empty]), expected)


def test_invalid_manifest_yields_no_keys(spark):
    assert_same_rows(
        parse_manifest_entries(spark, INVALID_MANIFEST_BODIES),
        [(body, 0, None, 0, False) for body in INVALID_MANIFEST_BODIES],
    )


def test_written_manifests_are_sorted_and_read_back_by_run(spark, tmp_path):
    keys_df = create_df(
        spark,
        [("a", "z"), ("a", 'qu"oté'), ("b", "k")],
        "source string, object_key string",
    )
    for run_id in ("run-1", "run-10"):
        manifests.write_manifests(
            keys_df, str(tmp_path), manifests.LISTING_KIND, run_id
        )

    assert json.loads((tmp_path / "a/s3_listings/run-1.json").read_text()) == {
        "keys": ['qu"oté', "z"]
    }
    manifests_df = manifests.read_manifest_files(spark, str(tmp_path), "run-1")
    assert_same_rows(
        manifests.get_manifest_keys(manifests_df, manifests.LISTING_KIND), keys_df
    )
    assert manifests.get_manifest_keys(manifests_df, manifests.MEMBERS_KIND).isEmpty()


def test_large_feed_writes_one_sorted_manifest_that_is_read_in_chunks(
    spark, tmp_path, all_partitions
):
    keys_df = spark.range(25_000).selectExpr(
        "if(id = 7, 'small', 'huge') AS source", "string(id) AS object_key"
    )
    manifests.write_manifests(keys_df, str(tmp_path), manifests.MEMBERS_KIND, "r")

    (path,) = tmp_path.glob("huge/*/*")
    assert (path.name, json.loads(path.read_text())["keys"]) == (
        "r.json",
        sorted({*map(str, range(25_000))} - {"7"}),
    )
    manifests_df = manifests.read_manifest_files(spark, str(tmp_path))
    assert collect_sorted_values(
        manifests_df.select(manifests.extract_run_id("manifest_key").alias("run")),
        "run",
    ) == 4 * ["r"]
    assert_same_rows(
        manifests.get_manifest_keys(manifests_df, manifests.MEMBERS_KIND), keys_df
    )

    # Intentionally truncate the manifest.
    path.write_bytes(path.read_bytes()[:-10])
    assert manifests.parse_manifests(manifests_df).filter("keys IS NULL").count() == 1


def test_reading_one_run_does_not_list_other_manifests(spark, tmp_path, monkeypatch):
    root = write_files(
        tmp_path,
        {
            f"a/s3_listings/{run_id}.json": json.dumps({"keys": [run_id]})
            for run_id in ("old", "new")
        },
    )
    monkeypatch.delattr(ObjectStore, "objects")
    manifests_df = manifests.read_manifest_files(spark, root, "new")
    assert_same_rows(
        manifests.get_manifest_keys(manifests_df, manifests.LISTING_KIND),
        [("a", "new")],
    )


def test_missing_manifest_directory_returns_empty_df(spark, tmp_path):
    assert manifests.read_manifest_files(spark, str(tmp_path / "nothing")).isEmpty()
