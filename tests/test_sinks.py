"""Tests for table replacement and incremental writes."""

import os
import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from farebox.plans.maintenance.retention import superseded_folders
from farebox.plans.maintenance.ridership import agency_totals_table
from farebox.sinks import filesystem
from farebox.sinks.database import Database, TableNotFoundError
from farebox.sinks.incremental import AppendTable, KeyedTable, PartitionedTable
from farebox.sinks.scratch import new_scratch_path, get_checkpoint_dir
from tests.compare import assert_same_rows


def failing_rows(spark):
    return spark.range(0, 8, 1, 4).selectExpr(
        "if(id < 7, id, raise_error('stop')) AS id"
    )


def test_replace_table_keeps_old_version_readable(spark, database):
    first = database.replace_table("numbers", spark.range(3))
    second = database.replace_table(
        "numbers", spark.table(database.qualified("numbers")).filter("id > 0")
    )
    assert spark.table(database.qualified("numbers")).count() == 2
    database.replace_table("numbers", spark.range(1).selectExpr("'one' AS word"))
    assert spark.table(database.qualified("numbers")).collect() == [("one",)]
    assert first.rows.count() == 3
    assert database.superseded_folders() == [first.path, second.path]


def test_failed_write_leaves_all_tables_unchanged(spark, database):
    database.replace_tables(a=spark.range(1), b=spark.range(2))
    with pytest.raises(Exception, match="stop"):
        database.replace_tables(a=spark.range(5), b=failing_rows(spark))
    assert [table.count() for table in database.tables("a", "b").values()] == [1, 2]
    assert spark.table(database.qualified("a")).count() == 1


@pytest.mark.parametrize(
    "statement", ["CREATE TABLE IF NOT EXISTS", "ALTER VIEW", "DROP TABLE"]
)
def test_interrupted_publish_keeps_tables_readable_and_is_completed_by_repair(
    spark, database, monkeypatch, statement
):
    database.replace_tables(a=spark.range(1), b=spark.range(1))
    wider_df = spark.range(2).selectExpr("id", "id AS m_1_2030")
    original_sql = spark.sql

    def fail_on_table_b(sql):
        if sql.startswith(f"{statement} `{database.name}`.`b"):
            raise RuntimeError("stop")
        return original_sql(sql)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stop"):
        patch.setattr(spark, "sql", fail_on_table_b)
        database.replace_tables(a=wider_df, b=wider_df)
    assert all(spark.table(database.qualified(name)).count() in (1, 2) for name in "ab")

    Database(spark, database.name, database.root).repair_catalog()
    assert all(
        spark.table(database.qualified(name)).columns == wider_df.columns
        for name in "ab"
    )
    assert len(spark.catalog.listTables(database.name, "*__v*")) == 2


def test_tables_resolve_without_catalog(spark, tmp_path):
    root = str(tmp_path / "it's here")
    Database(spark, "first_name", root).replace_table("numbers", spark.range(3))
    assert Database(spark, "second_name", root).table("numbers").count() == 3
    with pytest.raises(TableNotFoundError, match="other"):
        Database(spark, "first_name", root).table("other")


def test_catalog_resolves_relative_root_path(spark, tmp_path):
    database = Database(spark, "relative", os.path.relpath(tmp_path))
    database.replace_table("numbers", spark.range(3))
    assert spark.table("relative.numbers").count() == 3


def test_managed_table_is_never_dropped(spark, database):
    database.replace_table("ours", spark.range(1))
    spark.range(4).write.saveAsTable(database.qualified("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        database.replace_table("theirs", spark.range(1).toDF("other"))
    assert spark.table(database.qualified("theirs")).count() == 4


def test_view_reflects_replaced_table(spark, database):
    database.replace_table("numbers", spark.range(3))
    database.replace_view(
        "total", f"SELECT sum(id) AS total FROM {database.qualified('numbers')}"
    )
    database.replace_table("numbers", spark.range(5))
    assert spark.table(database.qualified("total")).first().total == 10


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        table.append(failing_rows(spark), 0)
    assert table.read("id bigint").isEmpty()
    for batch in (0, 0, 1):
        table.append(spark.range(2), batch)
    assert table.read().count() == 4


def test_append_compaction_bounds_file_listing_size(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), lookup_key="id", fan_in=3)
    listed_paths = []
    real_glob = filesystem.glob
    monkeypatch.setattr(
        filesystem,
        "glob",
        lambda *args: listed_paths.extend(matches := real_glob(*args)) or matches,
    )
    for batch in range(11):
        listed_paths.clear()
        table.append(
            spark.range(batch, batch + 1, numPartitions=1).withColumn(
                f"new_{batch // 5}", lit(1)
            ),
            batch,
        )
        assert len(listed_paths) <= 6
    assert_same_rows(
        table.look_up("id bigint", spark.range(1, 20, 4), before=9).collect(),
        [(1,), (5,)],
    )

    for folder in table.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
    assert table.read().selectExpr(
        "sum(id)", "count(*)", "count(new_0)", "count(new_2)"
    ).first() == (55, 11, 5, 1)


def test_keyed_table_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_every=2
    )
    batches = [
        {"a": 1, None: 1, "b": 1},
        {"a": 2, "b": 0},
        {None: 3, "b": 3},
        {"a": 0},
        {None: 0, "c": 5},
    ]
    expected = {}
    for batch, changes in enumerate(batches):
        assert_same_rows(table.read(before=batch).collect(), expected.items())
        table.merge(
            spark.createDataFrame(list(changes.items()), table.schema),
            batch,
            col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read().collect(), expected.items())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_compaction_writes_sorted_files_with_disjoint_key_ranges(
    spark, tmp_path, as_on_a_cluster
):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], compact_every=2)
    for batch in range(2):
        table.merge(spark.range(batch, 1000, 2).repartition(3, "id"), batch)
    keys_per_file = sorted(
        pq.read_table(path)["id"].to_pylist()
        for path in tmp_path.glob("compacted/*/*/*.parquet")
    )
    assert len(keys_per_file) > 4 and [
        key for keys in keys_per_file for key in keys
    ] == list(range(1000))


def test_deleting_superseded_folders_preserves_table_data(spark, tmp_path):
    database = Database(spark, "retained", str(tmp_path))
    keyed_table = KeyedTable(
        spark, database.folder("stream_job/table"), "id bigint", ["id"], compact_every=2
    )
    for batch in range(6):
        keyed_table.merge(spark.range(batch, batch + 1), batch)
    totals_table = agency_totals_table(database)
    for rows in ([(1, 10, 2024, 1), (1, 20, 2024, 2)], [(1, 21, 2024, 2)]):
        totals_table.replace_partitions(
            spark.createDataFrame(rows, totals_table.schema)
        )

    folders = superseded_folders(database)
    assert len(folders) == 6
    for folder in folders:
        shutil.rmtree(folder.removeprefix("file:"))
    assert not superseded_folders(database)
    # The last batch can still be replayed, so the snapshot before it must also remain readable.
    assert (keyed_table.read().count(), keyed_table.read(before=5).count()) == (6, 5)
    assert_same_rows(
        totals_table.read().collect(), [(1, 10, 2024, 1), (1, 21, 2024, 2)]
    )


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "value int, year int, month int", ["year", "month"]
    )
    table.replace_partitions(
        spark.createDataFrame([(1, 2024, 1), (2, 2024, 2), (3, 2024, 2)], table.schema)
    )
    january_partition = table.partitions()[2024, 1]
    table.replace_partitions(
        spark.createDataFrame([(4, 2024, 2), (5, 2025, 1)], table.schema)
    )
    assert_same_rows(table.read().collect(), [(1, 2024, 1), (4, 2024, 2), (5, 2025, 1)])
    assert table.partitions()[2024, 1] == january_partition


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
