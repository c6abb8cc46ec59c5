"""Test that publishing is atomic and that scratch tables are written to the shared directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    count_scanned_rows,
)
from tillwise import TableStore
from tillwise.sources.id_ranges import SortedSnapshot
from tillwise.sources.scratch import ScratchTable, get_shared_root
from tillwise.sources.tables import SchemaMismatchError


def reopen(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.folder)


def test_staged_rows_are_invisible_until_committed(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    staged = [
        store.stage("a", spark.range(2)),
        store.stage("b", spark.range(3), append=True),
    ]
    reader = reopen(store)
    assert len(reader.unused_folders()) == 2

    store.commit(*staged)
    assert [reader.read(table).count() for table in "ab"] == [1, 1]
    assert [reopen(store).read(table).count() for table in "ab"] == [2, 4]
    assert [
        path.removeprefix("file:") for path in store.unused_folders()
    ] == reader.folders("a")


def test_rejects_commit_from_stale_writer(spark, store):
    stale_writer = reopen(store)
    store.save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.save("a", spark.range(5))
    assert reopen(store).read("a").count() == 1


def test_save_preserves_unrelated_files(spark, store):
    unrelated_file = Path(store.folder, "a", "keep.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("mine")
    for n_rows in (1, 2):
        assert store.save("a", spark.range(n_rows)).count() == n_rows
    assert unrelated_file.read_text() == "mine"


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="no table orders"):
        store.read("orders")


def test_stage_split_writes_multiple_tables_including_empty_ones(spark, store):
    df = spark.range(4).withColumn("square", F.col("id") * F.col("id"))
    target_table = F.when(F.col("id") < 1, "low").otherwise("high")
    store.commit(
        *store.stage_split(
            df, target_table, {"low": ["id"], "high": ["square"], "never": ["id"]}
        )
    )
    assert_same_rows(store.read("low"), [(0,)])
    assert_same_rows(store.read("high"), [(1,), (4,), (9,)])
    assert_same_rows(store.read("never"), [])


def test_partition_pruning_applies_across_appended_loads(spark, store):
    for months in (["jan", "feb"], ["mar"]):
        df = make_df(spark, [(1, month) for month in months], "id long, month string")
        store.commit(store.stage("a", df, append=True, partition_by="month"))
    march_df = store.read("a").filter(F.col("month") == "mar")
    assert_same_rows(march_df, [(1, "mar")])
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(march_df)


@pytest.mark.parametrize(("n_stored", "n_folders"), [(3, 1), (20_000, 2)])
def test_upserts_and_deletes_survive_compaction(spark, store, n_stored, n_folders):
    expected = {key: str(key) for key in range(n_stored)}
    store.save("a", make_df(spark, expected.items(), "key long, value string"))
    batches = [
        [(0, "new", False), (1, None, True), (None, "no key", False)],
        [(0, None, True), (None, "again", False)],
    ]
    for batch in [*batches, [(1, "back", False), (-9, None, True)]]:
        changes_df = make_df(spark, batch, "key long, value string, gone boolean")
        store.commit(store.stage_upsert("a", changes_df, ["key"], deleted="gone"))
    expected.update({1: "back", None: "again"})
    del expected[0]

    assert_same_rows(store.read("a"), expected.items())
    assert_same_rows(
        store.read("a", matching=spark.range(3).toDF("key")), [(1, "back"), (2, "2")]
    )
    store.compact(max_folders=2)
    assert len(store.folders("a")) == n_folders
    assert_same_rows(reopen(store).read("a"), expected.items())


def test_upsert_and_append_reject_schema_mismatch(spark, store):
    store.save("a", spark.range(3).withColumn("value", F.lit(1)))
    for change in (
        store.stage_upsert("a", spark.range(1), ["id"]),
        store.stage("a", spark.range(1), append=True),
    ):
        with pytest.raises(SchemaMismatchError):
            store.commit(change)
    assert reopen(store).version == 1


def test_compaction_bounds_directory_count_across_appends(spark, store):
    for batch in range(50):
        store.commit(
            store.stage(
                "a",
                spark.range(batch * 100, batch * 100 + 100, numPartitions=1),
                append=True,
            )
        )
        store.compact()
        assert len(store.folders("a")) <= 17
        assert reopen(store).version == store.version
    assert_same_rows(store.read("a"), zip(range(5000)))


def test_small_batch_lookup_scans_bounded_rows_as_table_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    for size in (50_000, 500_000):
        store = TableStore(session, tmp_path / str(size))
        history_df = session.range(size, numPartitions=1)
        store.commit(store.stage_upsert("a", history_df, ["id"]))
        batch_df = make_df(
            session, [(0,), (size // 2,), (size - 1,), (None,)], "id long"
        )
        for matched_df in (
            store.read("a", matching=batch_df),
            SortedSnapshot(history_df, "id").near(batch_df),
        ):
            assert count_scanned_rows(matched_df) <= 3500
            assert matched_df.count() == 3


def test_scratch_tables_are_written_to_shared_directory(spark):
    table = ScratchTable(spark.range(5), highest=F.max("id"))
    files = [Path(uri.removeprefix("file://")) for uri in table.rows.inputFiles()]
    assert table.metrics == {"highest": 4}
    assert all(
        file.is_relative_to(get_shared_root(spark).removeprefix("file:"))
        for file in files
    )
    table.drop()
    assert not any(file.exists() for file in files)


def test_cluster_requires_configured_shared_directory():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
