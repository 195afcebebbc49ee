"""Tests that versioned tables commit atomically, even when a write fails or conflicts."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldbook.sources.batch_log import BatchLog
from fieldbook.sources.keyed import MAX_LAYERS, KeyedTable
from fieldbook.sources.route_store import open_route_store
from fieldbook.sources.schemas import SCHEMAS
from fieldbook.sources.versions import VersionedFolder
from fieldbook.sources.workspace import get_shared_folder
from tests.rows import make_dataframe, stop, values

JUNE = date(2026, 6, 1)


def test_missing_store_reads_as_empty(spark, tmp_path):
    stops = open_route_store(spark, f"{tmp_path}/absent").read()
    assert stops.schema == SCHEMAS["route_stops"]
    assert stops.isEmpty()


def test_full_overwrite_drops_partitions_without_stops(spark, tmp_path):
    store = open_route_store(spark, str(tmp_path))
    store.replace(
        make_dataframe(spark, "route_stops", [stop("a", route_date=JUNE), stop("b")])
    )
    assert values(store.read(["2026-06"]), "customer_key") == ["a"]
    store.replace(make_dataframe(spark, "route_stops", [stop("c")]))
    assert values(open_route_store(spark, str(tmp_path)).read(), "customer_key") == [
        "c"
    ]
    (unused_folder,) = VersionedFolder(spark, str(tmp_path)).unused_folders()
    assert values(spark.read.parquet(unused_folder), "customer_key") == ["a", "b"]


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, tmp_path):
    store = open_route_store(spark, str(tmp_path))
    store.replace(
        make_dataframe(spark, "route_stops", [stop("a", route_date=JUNE), stop("b")])
    )
    june_files = store.read(["2026-06"]).inputFiles()
    store.replace(make_dataframe(spark, "route_stops", []), ["2026-07"])
    assert store.read().inputFiles() == june_files
    with pytest.raises(ValueError, match="2026-06"):
        store.replace(
            make_dataframe(spark, "route_stops", [stop("x", route_date=JUNE)]),
            ["2026-07"],
        )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = open_route_store(spark, str(tmp_path))
    store.replace(make_dataframe(spark, "route_stops", [stop("a")]))
    failing_df = store.read().withColumn(
        "city", F.raise_error(F.lit("lost")).cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        store.replace(failing_df)
    assert values(open_route_store(spark, str(tmp_path)).read(), "customer_key") == [
        "a"
    ]


def test_commit_rejects_stale_base_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    base_version = folder.current()
    folder.commit(base_version, {}, writer="first")
    with pytest.raises(FileExistsError):
        folder.commit(base_version, {}, writer="second")
    assert folder.current().notes == {"writer": "first"}


def test_current_returns_latest_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version in range(10):
        assert folder.current().number == version
        folder.commit(folder.current(), {})


def test_keyed_table_upserts_match_dict_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, value int", ["key"])
    expected = {}
    for batch_id in range(MAX_LAYERS + 2):
        min_key = batch_id * 3 % 7
        keys = spark.range(min_key, min_key + 3, numPartitions=1).toDF("key")
        rows = keys.filter(f"key > {min_key}").withColumn(
            "value", F.explode(F.lit([batch_id, -1]))
        )
        table.upsert(rows, batch_id, cleared=keys)
        expected |= {
            min_key: [],
            min_key + 1: [batch_id, -1],
            min_key + 2: [batch_id, -1],
        }
        if batch_id in (2, MAX_LAYERS + 1):
            assert table.has_applied(batch_id) and not table.has_applied(batch_id + 1)
            table.upsert(rows, batch_id, cleared=keys)
            assert values(table.read()) == sorted(
                (k, v) for k in expected for v in expected[k]
            )


def test_small_upserts_are_compacted_without_rewriting_base_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fieldbook.sources.keyed.MAX_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(100))
    base_layers = VersionedFolder(spark, str(tmp_path)).current().folders("layer")
    table.upsert(spark.range(0), cleared=spark.range(1))
    table.upsert(spark.range(100, 101))
    assert (
        VersionedFolder(spark, str(tmp_path)).current().folders("layer")[:-1]
        == base_layers
    )
    assert values(table.read()) == [*range(1, 101)]


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint", max_folders=2)
    for batch_id in (0, 1, 1, 2, 2):
        assert values(log.append(spark.range(batch_id, batch_id + 1), batch_id)) == [
            batch_id
        ]
    assert values(log.read()) == [0, 1, 2]


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
