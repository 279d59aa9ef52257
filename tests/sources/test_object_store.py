import io

import pytest

from feedwharf.sources.object_store import ObjectStore, write_objects
from feedwharf.sources.raw_store import RawFolder
from tests.support.builders import create_df, make_raw_key, write_files
from tests.support.compare import assert_same_rows

WINDOW_SCHEMA = (
    "database_name string, feed_name string, first_day string, last_day string"
)


def test_arbitrary_keys_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "plain.gz",
        "../../../out",
        "a//b",
        "c/./d",
        "é" * 300,
        "~~+x",
        "_hidden",
        "[a]:*?%20 ",
        "folder/",
    ]
    objects = [(f"top/{name}", name) for name in names]
    root = tmp_path / "deep" / "root"
    write_objects(
        create_df(spark, objects, "object_key string, content string"), str(root)
    )

    store = ObjectStore(spark, str(root))
    assert sorted(
        (key, store.open(key).read().decode()) for key, *_ in store.objects("top")
    ) == sorted(objects)
    assert all(root in path.parents for path in tmp_path.rglob("*") if path.is_file())


def test_interrupted_write_preserves_existing_object(spark, tmp_path):
    store = ObjectStore(spark, str(tmp_path))
    store.copy_from(io.BytesIO(b"whole"), "top/key")
    with pytest.raises(InterruptedError), store.create("top/key") as target:
        target.write(b"ha")
        raise InterruptedError
    assert [(key, size) for key, size, _ in store.objects("top")] == [("top/key", 5)]


def test_raw_folder_lists_each_object_in_date_windows_once(spark, tmp_path):
    in_window = [
        make_raw_key("a", "20240702"),
        make_raw_key("a", "20240704", name="deep/er.zip"),
    ]
    out_of_window = [
        make_raw_key("a", "20240701"),
        make_raw_key("a", "20240705"),
        make_raw_key("b", "20240702"),
    ]
    malformed = [make_raw_key("a", "20240702", time="1")]
    raw_folder = RawFolder(
        write_files(
            tmp_path, dict.fromkeys(in_window + out_of_window + malformed, "123")
        )
    )
    windows = [
        ("db", "a", "20240702", "20240704"),
        ("db", "a", "20240704", "20240704"),
        ("db", "none", "0", "9"),
    ]

    listing_df = raw_folder.listing(create_df(spark, windows, WINDOW_SCHEMA))
    assert_same_rows(listing_df.drop("last_modified"), [(key, 3) for key in in_window])
    assert_same_rows(raw_folder.feed_folders(spark), [("db", "a"), ("db", "b")])


def test_missing_raw_folder_has_no_feeds(spark, tmp_path):
    assert RawFolder(str(tmp_path / "nothing")).feed_folders(spark).isEmpty()
