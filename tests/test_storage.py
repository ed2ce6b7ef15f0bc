"""Table writes are atomic when interrupted and idempotent when retried."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from millrace.operators.frames import create_literal_df
from millrace.session import clone_session
from millrace.storage.batches import AppendTable, UpsertTable
from millrace.storage.catalog import NAMESPACE_PREFIX_SETTING, Warehouse
from millrace.storage.folders import SHARED_FOLDER_SETTING, materialize, shared_folder
from millrace.storage.tables import PartitionedTable, Table
from tests.support import (
    SimulatedCrash,
    assert_same_result,
    list_file_mtimes,
    collect_rows,
    stopping_at_publication,
    collect_values,
)


def test_failed_task_keeps_previous_version(spark, output_dir):
    table = Table(spark, output_dir)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="task lost"):
        table.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('task lost'), id) AS id")
        )
    assert collect_values(table.read(), "id") == [0, 1]
    table.replace(spark.range(1))
    assert collect_values(table.read(), "id") == [0]


def test_failed_audit_prevents_publishing(spark, output_dir):
    def fail_audit(df):
        raise SimulatedCrash(f"{df.count()} rows")

    table = Table(spark, output_dir)
    with pytest.raises(SimulatedCrash, match="3 rows"):
        table.replace(spark.range(3), audit=fail_audit)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_replaced_from_its_own_rows(spark, output_dir):
    table = Table(spark, output_dir)
    first_version = table.replace(spark.range(2))
    assert collect_values(
        table.replace(first_version.selectExpr("id + 10 AS id")), "id"
    ) == [10, 11]
    assert collect_values(first_version, "id") == [0, 1]


def test_partition_is_replaced_independently_and_can_be_emptied(spark, output_dir):
    table = PartitionedTable(spark, output_dir)
    table.replace_parts(col("id") % 3, spark.range(6))
    table.replace_part("1", spark.range(10, 11))
    table.replace_part("2", spark.range(0))
    with stopping_at_publication(output_dir):
        table.replace_part("0", spark.range(0))
    assert collect_values(table.read(), "id") == [0, 3, 10]


def test_append_is_idempotent_per_batch_id(spark, output_dir):
    table = AppendTable(spark, output_dir, spark.range(0).schema)
    assert table.read().isEmpty()
    for batch_id in (9, 10, 10):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert table.batch_ids() == collect_values(table.read(), "id") == [9, 10]


def test_upserts_and_deletes_match_dict_semantics_across_snapshots(spark, output_dir):
    rng = random.Random(1)
    expected = {}
    states = []
    table = UpsertTable(
        spark, output_dir, ["key"], is_deleted=col("value") == 0, copy_every=2
    )
    for batch_id in range(6):
        batch = {key: rng.randrange(3) for key in rng.sample([None, *range(5)], 3)}
        records = [{"key": key, "value": value} for key, value in batch.items()]
        for _ in range(2 if batch_id == 4 else 1):
            table.write(
                batch_id, create_literal_df(spark, records, "key int, value int")
            )
        expected = {key: value for key, value in (expected | batch).items() if value}
        states.append(sorted(expected.items(), key=str))
    assert [
        sorted(collect_rows(table.read(before=batch_id + 1)), key=str)
        for batch_id in range(6)
    ] == states


def test_catalog_table_points_to_latest_version(spark, tmp_path):
    output_dir = str(tmp_path / "finance's reports")
    warehouse = Warehouse(
        clone_session(spark, {NAMESPACE_PREFIX_SETTING: "finance_"}), output_dir
    )
    for row_count in (1, 2):
        warehouse.replace_table("marts", "numbers", spark.range(row_count))
        assert warehouse.spark.table("finance_marts.numbers").count() == row_count
    assert Warehouse(spark, output_dir).read_stored("marts", "numbers").count() == 2


def test_catalog_and_storage_match_after_schema_or_partitioning_changes(
    spark, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    retyped = ["string(id) AS id", "1 AS added"]
    for columns, partition_by in (
        (["id"], []),
        (retyped, []),
        (retyped, ["added"]),
        (retyped, []),
        (["id"], []),
    ):
        df = spark.range(2).selectExpr(*columns)
        warehouse.replace_table("marts", "changing", df, partition_by=partition_by)
        assert_same_result(spark.table("marts.changing"), df)
        assert_same_result(warehouse.read_stored("marts", "changing"), df)
    assert len(list_file_mtimes(output_dir, "_PUBLISHED")) == 5


def test_interrupted_schema_change_keeps_previous_version(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace_table("marts", "stopped", spark.range(1))
    with stopping_at_publication(output_dir):
        warehouse.replace_table("marts", "stopped", spark.range(5).toDF("number"))
    assert collect_values(spark.table("marts.stopped"), "id") == [0]
    assert collect_values(warehouse.read_stored("marts", "stopped"), "id") == [0]


def test_managed_table_is_rejected_before_publishing(spark, output_dir):
    spark.range(3).write.saveAsTable("default.managed")
    with pytest.raises(ValueError, match="managed table"):
        Warehouse(spark, output_dir).replace_table(
            "default", "managed", spark.range(1).toDF("number")
        )
    assert spark.table("default.managed").count() == 3 and not list_file_mtimes(
        output_dir
    )


def test_dry_run_leaves_published_tables_unchanged(spark, output_dir):
    Warehouse(spark, output_dir).replace_table("marts", "published", spark.range(1))
    Warehouse(spark).replace_table("marts", "published", spark.range(5))
    assert spark.table("marts.published").count() == 1


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_temp_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)
