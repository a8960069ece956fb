from pathlib import Path

import pytest

from nextpick.sources import store as store_module
from nextpick.sources.store import Store, hash_partition_expr, publish_table
from tests.support import make_df, collect_sorted_rows


def pairs(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def get_input_directories(df):
    return {Path(file).parent for file in df.inputFiles()}


def test_publish_supersedes_previous_release_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    previous_df = publish_table(pairs(spark, ("a", 1)), tmp_path, "t")
    publish_table(pairs(spark, ("b", 2)), tmp_path, "t")
    assert collect_sorted_rows(Store(spark, tmp_path).read("t")) == [("b", 2)]
    assert (
        collect_sorted_rows(previous_df) == [("a", 1)]
        and (tmp_path / "notes.txt").exists()
    )


def test_external_readers_see_only_latest_release_at_stable_path(spark, tmp_path):
    for row in [("a", 1), ("b", 2)]:
        publish_table(pairs(spark, row), tmp_path, "t")
        assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/current/t")) == [row]
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
        ) == [row]


def test_interrupted_publish_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    store = Store(spark, tmp_path)
    publish_table(pairs(spark, ("a", 1)), tmp_path, "t")
    with pytest.raises(InterruptedError), store.publish() as release:
        release.write("t", pairs(spark, ("b", 2)))
        raise InterruptedError
    assert collect_sorted_rows(store.read("t")) == [("a", 1)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/current/t")) == [
        ("a", 1)
    ]
    publish_table(pairs(spark, ("c", 3)), tmp_path, "t")
    assert collect_sorted_rows(store.read("t")) == [("c", 3)]
    assert [release.number for release in store.releases()] == [1, 0]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path / "nowhere").read("t")


def test_upsert_updates_and_deletes_keys_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGES", 2)
    store = Store(spark, tmp_path)
    expected = [("a", 0), ("a", 0), ("b", 0), ("z", 0), ("z", 0)]
    publish_table(pairs(spark, *expected), tmp_path, "t")
    for upsert_row, deleted_key in [
        (("a", 1), "b"),
        (("b", None), "a"),
        (("c", 3), "x"),
        (("a", 4), "c"),
    ]:
        with store.publish() as release:
            release.upsert(
                "t", pairs(spark, upsert_row), ["key"], pairs(spark, (deleted_key, 0))
            )
            staged_df = release.read("t")
        unchanged_rows = [
            row for row in expected if row[0] not in (upsert_row[0], deleted_key)
        ]
        expected = sorted([upsert_row, *unchanged_rows])
        assert (
            collect_sorted_rows(staged_df)
            == collect_sorted_rows(store.read("t"))
            == expected
        )
    assert len(get_input_directories(store.read("t"))) == 2


def test_only_affected_partitions_are_read_and_rewritten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGES", 2)
    store = Store(spark, tmp_path)
    rows = {str(number): 0 for number in range(40)}
    with store.publish() as release:
        release.restart("t", pairs(spark, *rows.items()), hash_partition_expr("key", 4))
    initial_dirs = get_input_directories(store.read("t"))
    for value in (1, 2, 3):
        with store.publish() as release:
            release.upsert("t", pairs(spark, ("7", value)), ["key"])
    assert dict(collect_sorted_rows(store.read("t"))) == rows | {"7": 3}
    assert len(get_input_directories(store.read("t")) & initial_dirs) == 3
    assert (
        len(
            get_input_directories(store.latest().read("t", near=pairs(spark, ("7", 0))))
        )
        == 1
    )


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGES", 2)
    store = Store(spark, tmp_path)
    for number in range(13):
        with store.publish() as release:
            release.append("t", pairs(spark, ("a", number)))
    assert collect_sorted_rows(store.read("t")) == [
        ("a", number) for number in range(13)
    ]
    assert len(get_input_directories(store.read("t"))) == 3


def test_only_one_concurrent_publish_succeeds(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(spark, tmp_path).publish() as release:
        release.write("t", pairs(spark, ("slow", 1)))
        publish_table(pairs(spark, ("fast", 2)), tmp_path, "t")
    assert collect_sorted_rows(Store(spark, tmp_path).read("t")) == [("fast", 2)]
