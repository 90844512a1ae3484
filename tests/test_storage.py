"""Tests for versioned folders, keyed Parquet tables and the shared checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from basinscope.sources import stored_table, versions
from basinscope.sources.scratch import (
    checkpoint_reliably,
    materialize,
    get_checkpoint_folder,
)
from basinscope.sources.stored_table import KeyedParquetTable, create_bucketed_table
from basinscope.sources.versions import VersionedFolder
from tests.helpers import get_physical_plan, rows_of

SCHEMA = "code string, amount int"


def rows(spark, **amounts):
    values = ", ".join(
        f"('{code}', {amount})" for code in amounts for amount in amounts[code]
    )
    return spark.sql(f"SELECT * FROM VALUES {values} t(code, amount)")


def test_only_committed_version_becomes_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish("12:00 / first.run") as first_path:
        pass
    with pytest.raises(InterruptedError), folder.publish():
        raise InterruptedError
    assert list(folder.newest_first()) == [(1, first_path, "12:00 / first.run")]
    for _ in range(10):
        with folder.publish() as latest_path:
            pass
    assert folder.current() == latest_path


def test_concurrent_publish_rejects_later_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another run"), folder.publish(
        "slower"
    ), folder.publish("faster"):
        pass
    assert [version.label for version in folder.newest_first()] == ["faster"]


@pytest.mark.parametrize("layout", [{}, {"partition_by": ["code"]}, {"buckets": 3}])
def test_merge_upserts_and_deletes_all_rows_per_key(spark, tmp_path, layout):
    table = KeyedParquetTable(spark, str(tmp_path), SCHEMA, ["code"], **layout)
    assert rows_of(table.read()) == []
    table.merge(rows(spark, a=[1, 2], b=[3], c=[4]), "first")
    initial_df = table.read()
    table.merge(rows(spark, a=[5], d=[6]), "second", delete=rows(spark, a=[0], b=[0]))
    assert rows_of(table.read()) == [("a", 5), ("c", 4), ("d", 6)]
    table.merge(rows(spark, b=[7, 8]), "third", delete=rows(spark, d=[0]))
    assert rows_of(table.read()) == [("a", 5), ("b", 7), ("b", 8), ("c", 4)]
    assert rows_of(table.rows_of("second")) == [("a", 5), ("d", 6)]
    assert rows_of(initial_df) == [("a", 1), ("a", 2), ("b", 3), ("c", 4)]


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, stop_before_commit):
    table = KeyedParquetTable(spark, str(tmp_path), SCHEMA, ["code"])
    table.replace(rows(spark, a=[1]), "first")
    stop_before_commit(str(tmp_path))
    with pytest.raises(InterruptedError):
        table.merge(rows(spark, a=[2], lost=[0]), "second")
    assert (rows_of(table.read()), list(table.labels())) == ([("a", 1)], ["first"])
    table.merge(rows(spark, a=[3]), "second")
    assert rows_of(table.read()) == [("a", 3)]


def test_compaction_preserves_rows_and_labels_and_supersedes_old_files(spark, tmp_path):
    table = KeyedParquetTable(spark, str(tmp_path), SCHEMA, ["code"], compact_after=2)
    for batch_id, code in enumerate("abcab"):
        table.merge(rows(spark, **{code: [batch_id]}), str(batch_id))
    assert rows_of(table.read()) == [("a", 3), ("b", 4), ("c", 2)]
    assert list(table.labels()) == list("43210")
    superseded = table.superseded_paths()
    assert len(superseded) == 3 and all(Path(path).exists() for path in superseded)
    assert not any(
        path in file for path in superseded for file in table.read().inputFiles()
    )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert rows_of(checkpoint_reliably(spark.range(2))) == [(0,), (1,)]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    def make_fake_session(master, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert get_checkpoint_folder(make_fake_session("local[2]")).startswith("file:")
    assert (
        get_checkpoint_folder(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session("yarn"))


@pytest.mark.parametrize(
    ("limit", "join"),
    [(2, "BroadcastHashJoin LeftSemi"), (1, "SortMergeJoin LeftSemi")],
)
def test_lookup_broadcasts_keys_only_within_limit(
    spark, tmp_path, settings, monkeypatch, limit, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(stored_table, "MAX_BROADCAST_KEYS", limit)
    table = KeyedParquetTable(spark, str(tmp_path), SCHEMA, ["code"])
    keys_df = rows(spark, a=[0, 0], b=[0]).select("code")
    assert rows_of(table.look_up(keys_df)) == []
    table.merge(rows(spark, a=[1], b=[2], c=[3]), "first")
    table.merge(rows(spark, a=[4], d=[5]), "second", delete=rows(spark, b=[0]))
    table.merge(rows(spark, a=[6, 7]), "third")
    result_df = table.look_up(keys_df)
    assert join in get_physical_plan(result_df)
    assert rows_of(result_df) == [("a", 6), ("a", 7)]


def test_small_batches_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedParquetTable(spark, str(tmp_path), SCHEMA, ["code"], compact_after=2)
    table.replace(rows(spark, many=range(30), gone=[0]), "first")
    snapshot_files = set(table.read().inputFiles())
    table.merge(rows(spark, a=[1]), "0", delete=rows(spark, gone=[0]))
    for batch_id, code in enumerate("abcb", 1):
        table.merge(rows(spark, **{code: [batch_id]}), str(batch_id))
    assert rows_of(table.read().filter("code <> 'many'")) == [
        ("a", 1),
        ("b", 4),
        ("c", 3),
    ]
    assert snapshot_files < set(table.read().inputFiles())
    assert (list(table.labels()), len(table.superseded_paths())) == (
        [*"43210", "first"],
        6,
    )


def test_merge_does_not_list_full_commit_history(spark, tmp_path, monkeypatch):
    for batch_id in range(1, 4321):
        (tmp_path / "_commits" / str(batch_id)).mkdir(parents=True)
        (tmp_path / "_commits" / str(batch_id) / f"0.changes-batch-{batch_id}").touch()
    listed_paths = []
    original_list_names = versions.list_names
    monkeypatch.setattr(
        versions,
        "list_names",
        lambda spark, path: listed_paths.append(path)
        or original_list_names(spark, path),
    )

    table = KeyedParquetTable(spark, str(tmp_path), SCHEMA, ["code"], compact_after=2)
    assert table.last_label() == "batch-4320" and len(listed_paths) < 30
    table.replace(rows(spark, many=range(30)), "start")
    for batch_id in range(4):
        listed_paths.clear()
        table.merge(rows(spark, a=[batch_id]), str(batch_id))
        assert len(listed_paths) < 10 and all(
            int(Path(path).name) > 4320 for path in listed_paths
        )
    assert rows_of(
        KeyedParquetTable(spark, str(tmp_path), SCHEMA, ["code"])
        .read()
        .filter("code = 'a'")
    ) == [("a", 3)]


def test_small_lookup_prunes_bucket_partitions(spark, tmp_path):
    table = create_bucketed_table(spark, str(tmp_path), SCHEMA, ["code"])
    table.merge(
        spark.range(500).selectExpr("concat('c', id) AS code", "int(id) AS amount"),
        "first",
    )
    table.merge(rows(spark, c7=[-7], c8=[-8]), "second")
    result_df = table.look_up(rows(spark, c7=[0]).select("code"))
    assert len(list(tmp_path.glob("version=1/*/bucket=*"))) == 32
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*\(bucket#\d+ = \d+\)",
                get_physical_plan(result_df),
            )
        )
        == 3
    )
    assert rows_of(result_df) == [("c7", -7)]
