import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from shelfrank.storage import clustered
from shelfrank.storage.folders import Folder
from shelfrank.storage.runs import RunFolder
from shelfrank.storage.scratch import (
    get_checkpoint_dir,
    materialize,
    materialize_with_count,
    release,
    get_scratch_root,
)
from shelfrank.storage.tables import AppendOnlyTable, KeyedTable, TotalsTable
from tests.support import rows_of


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their partitions."""
    value = when(col("id") == 99, raise_error("stopped")).otherwise(col("id"))
    return spark.range(100).select(col("id").alias("key"), value.alias("value"))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df, count = materialize_with_count(spark.range(5))
    assert count == df.count() == 5
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())
    assert materialize_with_count(spark.range(5).filter("id < 0").distinct())[1] == 0


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_checkpoint_dir_is_required_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_table_is_atomic_and_never_overwrites(spark, tmp_path, failing_rows):
    target = Folder(spark, str(tmp_path)) / "table"
    with pytest.raises(Exception, match="stopped"):
        target.publish_table(failing_rows)
    assert not target.exists()
    target.publish_table(spark.range(3))
    with pytest.raises(FileExistsError):
        target.publish_table(spark.range(9))
    assert target.read_table().count() == 3


def test_run_folder_reuses_outputs_and_rejects_changed_settings(spark, tmp_path):
    RunFolder(spark, str(tmp_path), {"sizes": (1, 2)}).table(
        "t", lambda: spark.range(3)
    )
    rerun = RunFolder(spark, str(tmp_path), {"sizes": (1, 2)})
    assert rerun.table("t", lambda: pytest.fail("built twice")).count() == 3
    with pytest.raises(FileExistsError, match="differs in sizes"):
        RunFolder(spark, str(tmp_path), {"sizes": (1, 3)})


def test_run_folder_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "t").mkdir()
    with pytest.raises(FileExistsError, match="holds other files"):
        RunFolder(spark, str(tmp_path), {})


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, snapshot_every):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every), {}
    for changes in (
        {1: 1, 2: 1},
        {2: None, 3: 2},
        {},
        {2: 4, 1: None},
        {3: 5},
        {9: None},
    ):
        changes_df = spark.createDataFrame(changes.items(), "key long, value long")
        table.upsert(
            changes_df, delete_where=col("value").isNull(), note={"size": len(changes)}
        )
        expected |= changes
        assert dict(table.read().collect()) == {
            k: v for k, v in expected.items() if v is not None
        }
    assert [table.note(version)["size"] for version in table.versions()] == [
        2,
        2,
        0,
        2,
        1,
        1,
    ]
    assert (tmp_path / "snapshots").exists() == (snapshot_every == 2)


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path, failing_rows):
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), ["key"])
    append_only_table = AppendOnlyTable(spark, str(tmp_path / "growing"))
    initial_df = spark.createDataFrame([(1, 10)], "key long, value long")
    for table, commit in (
        (keyed_table, keyed_table.upsert),
        (append_only_table, append_only_table.append),
    ):
        commit(initial_df)
        with pytest.raises(Exception, match="stopped"):
            commit(failing_rows)
        with pytest.raises(ValueError, match="does not come after"):
            commit(initial_df, version=0)
        assert list(table.versions()) == [0] and rows_of(table.read()) == [(1, 10)]


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    published_df = Folder(spark, str(tmp_path / "kept")).publish_table(spark.range(3))
    before = get_scratch_root(spark).children()
    scratch_df = materialize(published_df)
    release(published_df, scratch_df.select("id"))
    assert published_df.count() == scratch_df.count() == 3
    release(scratch_df)
    assert get_scratch_root(spark).children() == before


def test_totals_upsert_does_not_read_existing_rows(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), ["key"], ["latest"])
    schema = "key long, total long, latest long"
    table.upsert(spark.createDataFrame([(1, 10, 7), (2, 20, None)], schema).coalesce(1))
    [parquet_file] = tmp_path.rglob("*.parquet")
    content = parquet_file.read_bytes()
    # The file is corrupted on purpose, so that any attempt to read it fails.
    parquet_file.write_bytes(bytes(len(content)))
    table.upsert(spark.createDataFrame([(1, 1, 3), (2, 2, 4), (3, 3, None)], schema))
    parquet_file.write_bytes(content)
    assert sorted(map(tuple, table.read().collect())) == [
        (1, 11, 7),
        (2, 22, 4),
        (3, 3, None),
    ]


def test_totals_are_consistent_across_snapshots(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    for count in range(1, 6):
        table.upsert(spark.range(1).selectExpr("id as key", "5L as total"))
        assert rows_of(table.read()) == [(0, 5 * count)]
    assert len(list((tmp_path / "snapshots").glob("0*"))) == 2


def test_commit_does_not_scan_version_history(spark, tmp_path, monkeypatch):
    for version in range(5000):
        (tmp_path / f"changes/{version:010d}").mkdir(parents=True)
    (tmp_path / "snapshots/0000004995").mkdir(parents=True)
    original_exists, probes = Folder.exists, []
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder: probes.append(folder) or original_exists(folder),
    )
    monkeypatch.setattr(Folder, "children", lambda _: pytest.fail("listed a folder"))
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1))
    assert (tmp_path / "changes/0000005000").exists() and len(probes) < 80


def test_clustered_table_lookup_prunes_partitions(spark, monkeypatch):
    monkeypatch.setattr(clustered, "ROWS_PER_CLUSTER", 100)
    table = clustered.ClusteredTable(
        spark.range(1000).selectExpr("id % 500 as key", "id as value"), "key"
    )
    matched_df = table.rows_of(spark.createDataFrame([(7,), (7,), (None,)], "key int"))
    assert rows_of(matched_df) == [(7, 7), (7, 507)]
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*cluster#\d+ = \d", plan)
    assert table.rows_of(spark.range(0).toDF("key")).isEmpty()
