from pathlib import Path
from types import SimpleNamespace

import pytest

from starsift import workspace
from starsift.sources.versioned import VersionedTable
from tests.builders import make_df


def test_add_appends_and_replace_overwrites(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "odd name, with 100%"))
    assert not table.exists()
    table.add(make_df(spark, n=[1]))
    table.add(make_df(spark, n=[2]))
    assert sorted(table.read().collect()) == [(1,), (2,)]
    table.replace(table.read().selectExpr("sum(n) AS n"))
    assert VersionedTable(spark, table.folder).read().collect() == [(3,)]
    assert (table.version(), len(table.superseded_folders())) == (2, 2)


def test_upserts_keep_latest_row_across_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"], compact_every=2)
    expected = {}
    for step, keys in enumerate([["a", "b"], ["b", "c"], ["a"], ["c", "d"]]):
        table.add(make_df(spark, key=keys, step=[step] * len(keys)))
        expected |= dict.fromkeys(keys, step)
        assert dict(table.read().collect()) == expected
    assert len(table.superseded_folders()) == 2
    assert dict(VersionedTable(spark, table.folder).read().collect()) == expected


def test_incremental_read_scans_only_later_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"], compact_every=2)
    table.replace(make_df(spark, key=["a", "a", "z", None], step=[0] * 4))
    for step, key in enumerate("abcb", 1):
        table.add(make_df(spark, key=[key], step=[step]))
    assert sorted(table.read(after=0).collect()) == [("a", 1), ("b", 4), ("c", 3)]
    assert sorted(table.read(after=2).filter("step > 2").collect()) == [
        ("b", 4),
        ("c", 3),
    ]
    assert len({Path(file).parent for file in table.read(after=3).inputFiles()}) == 1
    assert table.read(after=4).select("key", "step").isEmpty()


def test_compaction_preserves_all_appended_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_every=2)
    for n in range(10):
        table.add(make_df(spark, n=[n]))
    df = VersionedTable(spark, table.folder).read()
    assert sorted(df.collect()) == [(n,) for n in range(10)]
    assert len({Path(file).parent for file in df.inputFiles()}) == 2


def test_failed_write_leaves_previous_version_intact(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_df(spark, n=[1]))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) AS n")
        )
    assert table.read().collect() == [(1,)]
    table.replace(make_df(spark, n=[2]))
    assert (table.version(), table.read().collect()) == (1, [(2,)])


def test_scratch_paths_and_checkpoints_use_configured_shared_dir(spark):
    shared_dir = workspace.get_shared_folder(spark)
    first_path = workspace.make_scratch_path(spark, "job")
    second_path = workspace.make_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(shared_dir)
    assert (
        "ReliableCheckpointRDD"
        in workspace.materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def mock_session_without_shared_dir(master):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        workspace.get_shared_folder(mock_session_without_shared_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_session_without_shared_dir("yarn"))
