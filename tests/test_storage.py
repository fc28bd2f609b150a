from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartferry.runtime import (
    fits_broadcast,
    map_concurrently,
    materialize,
    scratch_scope,
    shared_folder,
)
from cartferry.sources.legacy import AREAS, SCHEMAS, CatalogDatabase, read_table
from cartferry.sources.rewriting import compact_table, merge_rows
from cartferry.sources.warehouse import Warehouse
from tests.helpers import create_df, collect_sorted_rows, read_stored_rows


def test_failed_write_aborts_entire_commit(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace("a", spark.range(2))
    with pytest.raises(
        PySparkException, match="on purpose"
    ), warehouse.commit() as commit:
        commit.replace("a", spark.range(5))
        commit.record("a", done=True)
        commit.replace(
            "b",
            spark.range(5).select(F.raise_error("on purpose").cast("long").alias("id")),
        )
    reopened = Warehouse(spark, target)
    assert (reopened.table_names(), reopened.progress("a")) == (["a"], {})
    assert collect_sorted_rows(reopened.read("a")) == [(0,), (1,)]


def test_replacing_table_from_itself_keeps_old_snapshot_readable(spark, target):
    warehouse = Warehouse(spark, target)
    old_df = warehouse.replace("a", spark.range(2))
    old_paths = warehouse.paths("a")
    new_df = warehouse.replace("a", old_df.withColumn("id", F.col("id") + 10))
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert warehouse.unused_folders() == old_paths


def test_progress_is_preserved_on_append_and_reset_on_replace(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.commit() as commit:
        commit.append("a", create_df(spark, "x int, y int", [(1, 2)]))
        commit.record("a", cursor=7)
    with warehouse.commit() as commit:
        commit.append("a", create_df(spark, "y int, x int", [(4, 3)]))
    assert Warehouse(spark, target).progress("a") == {"cursor": 7}
    assert read_stored_rows(spark, target, "a") == [(1, 2), (3, 4)]
    warehouse.replace("a", spark.range(1))
    assert warehouse.progress("a") == {}


def test_append_rejects_schema_mismatch(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace("a", spark.range(1))
    with pytest.raises(
        ValueError, match="id:bigint, id:int"
    ), warehouse.commit() as commit:
        commit.append("a", create_df(spark, "id int", [(1,)]))


def test_conflicting_concurrent_write_is_rejected(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.replace("a", spark.range(1))
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.replace("a", spark.range(5))
    assert read_stored_rows(spark, target, "a") == [(0,)]


def test_merge_rewrites_only_files_with_deleted_rows(spark_at_scale, target):
    warehouse = Warehouse(spark_at_scale, target)
    original_files = set(
        warehouse.replace(
            "a", spark_at_scale.range(0, 40, numPartitions=4)
        ).inputFiles()
    )
    for deleted_id, unchanged_count in ((5, 3), (6, 3), (999, 3), (35, 2)):
        with warehouse.commit() as commit:
            keys_df = spark_at_scale.range(deleted_id, deleted_id + 1)
            merge_rows(commit, "a", keys_df, keys_df.withColumn("id", -F.col("id")))
        assert (
            len(original_files & set(warehouse.read("a").inputFiles()))
            == unchanged_count
        )
    expected = set(range(40)) - {5, 6, 35} | {-5, -6, -999, -35}
    assert read_stored_rows(spark_at_scale, target, "a") == [
        (n,) for n in sorted(expected)
    ]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_partitioned_table_can_be_merged_twice_in_one_commit(request, target, session):
    warehouse = Warehouse(request.getfixturevalue(session), target)
    df = create_df(
        warehouse.spark,
        "id long, shelf string",
        [(1, "a"), (2, "a"), (3, "b c/d"), (4, "e")],
    )
    with warehouse.commit() as commit:
        commit.replace("a", df.coalesce(1), partition_by="shelf")
    unchanged_files = warehouse.read_partitions("a", ["e"]).inputFiles()
    with warehouse.commit() as commit:
        for key in (1, 3):
            updated_df = df.filter(F.col("id") == key).withColumn(
                "shelf", F.lit("b c/d" if key == 1 else "f")
            )
            merge_rows(commit, "a", updated_df.select("id"), updated_df)
    assert collect_sorted_rows(warehouse.read("a")) == [
        (1, "b c/d"),
        (2, "a"),
        (3, "f"),
        (4, "e"),
    ]
    assert collect_sorted_rows(warehouse.read_partitions("a", ["b c/d"])) == [
        (1, "b c/d")
    ]
    assert warehouse.read_partitions("a", ["e"]).inputFiles() == unchanged_files


def test_compaction_preserves_rows_and_progress(spark, target):
    warehouse = Warehouse(spark, target)
    for batch_id in range(11):
        with warehouse.commit() as commit:
            commit.append("a", spark.range(batch_id, batch_id + 1, numPartitions=1))
            commit.record("a", last_batch=batch_id)
    compact_table(Warehouse(spark, target), "a")
    compacted = Warehouse(spark, target)
    assert (len(compacted.read("a").inputFiles()), compacted.progress("a")) == (
        1,
        {"last_batch": 10},
    )
    assert collect_sorted_rows(compacted.read("a")) == [(n,) for n in range(11)]


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = map_concurrently(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
        files = [
            Path(urlparse(file).path) for df in scoped_dfs for file in df.inputFiles()
        ]
        assert all(
            file.is_relative_to(urlparse(shared_folder(spark)).path) and file.exists()
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "threshold, fits", [("8192", True), ("8191b", False), ("8KB", True), ("-1", False)]
)
def test_fits_broadcast_respects_configured_threshold(spark, threshold, fits):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert fits_broadcast(session.range(1024)) == fits


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def write_areas(directory: Path, **changed) -> str:
    default_columns = {
        "note": ["x"],
        "ACTIVE": [1],
        "name": ["A"],
        "rgt": [2],
        "lft": [1],
        "parent_id": [0],
        "id": [5],
    }
    columns = {
        name: values for name, values in (default_columns | changed).items() if values
    }
    pq.write_table(pa.table(columns), directory / f"{AREAS}.parquet")
    return str(directory)


def test_read_table_conforms_source_to_declared_schema(spark, tmp_path):
    areas_df = read_table(spark, write_areas(tmp_path), AREAS)
    assert (areas_df.schema, collect_sorted_rows(areas_df)) == (
        SCHEMAS[AREAS],
        [(5, 0, 1, 2, "A", 1)],
    )


@pytest.mark.parametrize(
    "changed, message",
    [
        ({"lft": None}, "legacy_areas lacks the column.* lft"),
        ({"lft": ["1"]}, "lft is string, expected int"),
    ],
)
def test_read_table_rejects_incompatible_source_schema(
    spark, tmp_path, changed, message
):
    with pytest.raises(ValueError, match=message):
        read_table(spark, write_areas(tmp_path, **changed), AREAS)


def test_read_table_supports_catalog_database(spark, tmp_path):
    spark.read.parquet(
        f"{write_areas(tmp_path)}/{AREAS}.parquet"
    ).createOrReplaceGlobalTempView(AREAS)
    database = CatalogDatabase(spark, "global_temp")
    assert AREAS in database and "other" not in database
    assert collect_sorted_rows(read_table(spark, database, AREAS), "id") == [(5,)]
