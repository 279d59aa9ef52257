"""Tests for writing rows that each contain a large file. All data is synthetic."""

from contextlib import contextmanager
from types import SimpleNamespace

from feedwharf.sources.object_store import ObjectStore, write_objects
from tests.support.builders import create_df

MAX_BYTES = 4 << 20


def test_large_object_is_written_intact_in_bounded_chunks(spark, tmp_path, monkeypatch):
    original_create = ObjectStore.create

    @contextmanager
    def create_with_write_limit(store, key):
        def write(chunk):
            if len(chunk) > MAX_BYTES:
                raise MemoryError("too much at once")
            target.write(chunk)

        with original_create(store, key) as target:
            yield SimpleNamespace(write=write)

    class WriteLimitedStore(ObjectStore):
        create = create_with_write_limit

        def copy_from(self, source, key):
            with self.create(key) as target:
                target.write(source.read())

    monkeypatch.setattr("feedwharf.sources.object_store.ObjectStore", WriteLimitedStore)
    payload = bytes(range(251)) * (MAX_BYTES // 100)
    contents = {
        str(size): payload[:size]
        for size in (0, 1, MAX_BYTES, MAX_BYTES + 1, len(payload))
    }
    df = create_df(
        spark, [*contents.items(), ("null", None)], "object_key string, content binary"
    )
    write_objects(df.union(df).repartition(2), str(tmp_path))
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        **contents,
        "null": b"",
    }
