"""Tests for output tables and the file zone."""

from hashlib import md5
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from holdfast.runtime import create_small_df
from holdfast.sources import storage, store
from holdfast.sources.files import checksum
from holdfast.sources.zone import FileZone, UnwritablePathError
from tests.support.compare import collect_by_key


def pairs(spark, **values):
    return create_small_df(spark, values.items(), "key string, value int")


def test_publish_overwrites_existing_rows(spark, out):
    out.publish("t", pairs(spark, a=1, b=2))
    out.publish("t", pairs(spark, a=3))
    assert collect_by_key(out.read("t"), "key", "value") == {"a": 3}


def test_failed_write_preserves_existing_data(spark, out):
    out.publish("t", pairs(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "'b' key", "int(if(id = 7, raise_error('stop'), id)) value"
    )
    with pytest.raises(PySparkException):
        out.publish("t", failing_df)
    assert collect_by_key(out.read("t"), "key", "value") == {"a": 1}


def test_append_is_idempotent_per_version(spark, out):
    table = out.table("t")
    for version, key in [(0, "a"), (1, "b"), (1, "b"), (0, "a")]:
        table.append(pairs(spark, **{key: version}), version)
    assert collect_by_key(table.read(), "key", "value") == {"a": 0, "b": 1}
    assert collect_by_key(table.read(as_of=0), "key", "value") == {"a": 0}


def test_compaction_preserves_upserts_and_deletes(spark, out, monkeypatch):
    monkeypatch.setattr(store, "CHANGES_PER_SNAPSHOT", 2)
    table = out.table("t", ["key"])
    for changes in [
        {"a": 1, "b": 1, "c": 1},
        {"a": 2, "b": None},
        {"c": None},
        {"c": 4},
    ]:
        table.upsert(pairs(spark, **changes), remove=F.isnull("value"))
    assert collect_by_key(out.read("t"), "key", "value") == {"a": 2, "c": 4}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_reads_and_writes_do_not_scan_full_version_history(spark, out, monkeypatch):
    for version in range(300):
        version_dir = Path(out.path("t"), f"{version:010d}-changes-00000000")
        version_dir.mkdir(parents=True)
        (version_dir / "_SUCCESS").touch()
    exists_calls, original_exists = [], storage.exists
    monkeypatch.setattr(
        storage,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    out.publish("t", pairs(spark, a=1))
    out.table("t").append(pairs(spark, b=2))
    assert collect_by_key(out.read("t"), "key", "value") == {"a": 1, "b": 2}
    assert collect_by_key(out.table("t").read(as_of=300), "key", "value") == {"a": 1}
    assert len(exists_calls) < 10


def test_empty_partitioned_table_preserves_columns(spark, out):
    stored_df = out.publish("t", pairs(spark), partition_by=["key"])
    assert (stored_df.columns, stored_df.count()) == (["key", "value"], 0)


def test_reading_missing_table_raises(out):
    assert not out.table("t").exists()
    with pytest.raises(FileNotFoundError):
        out.read("t")


def test_zone_lists_directories_and_empty_and_hidden_files(spark, tmp_path):
    zone = FileZone(f"file:{tmp_path}")
    files = {
        "a/b/deep.csv": b"12345",
        "a/_hidden": b"x",
        ".empty": b"",
        "plain.csv.gz": b"as is",
    }
    for path, content in files.items():
        zone.write(path, [content])
    zone.make_folder("bare")
    expected = {
        path: (False, len(data), md5(data).hexdigest()) for path, data in files.items()
    }
    expected |= dict.fromkeys(["a", "a/b", "bare"], (True, None, None))
    listing_df = zone.listing(spark).withColumn("md5", checksum("md5"))
    assert (
        collect_by_key(listing_df, "file_path", "is_dir", "size_bytes", "md5")
        == expected
    )


def test_interrupted_write_leaves_no_partial_file(tmp_path):
    def failing_chunks():
        yield b"first half"
        raise ConnectionError

    zone = FileZone(str(tmp_path))
    zone.write("file", [b"old"])
    with pytest.raises(ConnectionError):
        zone.write("file", failing_chunks())
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"old"
    ]


@pytest.mark.parametrize(
    "path", ["../x", "/x", "a/../../x", "", "file/below", "folder", "x" * 300]
)
def test_zone_rejects_unwritable_paths(tmp_path, path):
    zone = FileZone(str(tmp_path / "zone"))
    zone.write("file", [b""])
    zone.make_folder("folder")
    with pytest.raises(UnwritablePathError):
        zone.write(path, [b"data"])
    assert [entry.name for entry in tmp_path.iterdir()] == ["zone"]
