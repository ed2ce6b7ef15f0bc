"""Larger tables increase task count rather than task size, and monthly marts are written without a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id, xxhash64

from millrace import sizing
from millrace.plans.warehouse import Mart, read_model
from millrace.session import clone_session
from millrace.storage.catalog import Warehouse
from millrace.storage.folders import input_bytes
from tests.support import collect_rows


def build(
    warehouse: Warehouse, name: str, source_df: DataFrame, transform
) -> DataFrame:
    warehouse.replace_table("raw", "raw_source", source_df)
    Mart(name, ["raw_source"], transform).build(warehouse)
    return read_model(warehouse, name)


def account_months(spark: SparkSession, num_months: int) -> DataFrame:
    month_date = (
        f"add_months(DATE '2023-01-01', nullif(id % {num_months}, 0)) AS month_date"
    )
    return spark.range(0, 500, numPartitions=1).selectExpr(
        "id AS account_id", month_date
    )


def test_large_mart_input_is_split_across_tasks(spark):
    single_core_settings = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": False,
    }
    session = clone_session(spark, single_core_settings)
    source_40mb_df = session.range(0, 5_000_000, numPartitions=1).select(
        xxhash64("id").alias("key")
    )

    def count_rows_by_task(df: DataFrame) -> DataFrame:
        shuffled = df.withColumn("scan", spark_partition_id()).repartition("key")
        return (
            shuffled.withColumn("shuffle", spark_partition_id())
            .groupBy("scan", "shuffle")
            .count()
        )

    tasks = build(Warehouse(session), "fct_tasks", source_40mb_df, count_rows_by_task)
    scan_tasks, shuffle_tasks, row_count = tasks.agg(
        count_distinct("scan"), count_distinct("shuffle"), F.sum("count")
    ).first()
    assert scan_tasks >= 3 and shuffle_tasks >= 5
    assert row_count == 5_000_000


def test_monthly_mart_write_uses_no_sort_memory(spark):
    source_df = account_months(spark, 24)
    sc, job_group = spark.sparkContext, "monthly mart"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        stored = build(Warehouse(spark), "fct_mrr_waterfall", source_df, lambda df: df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert {
        store.lastStageAttempt(stage).peakExecutionMemory() for stage in stages
    } == {0}
    assert collect_rows(stored) == collect_rows(source_df)


def test_mart_keeps_all_rows_when_partitions_exceed_open_file_limit(spark):
    source_df = account_months(spark, 70)
    assert collect_rows(
        build(Warehouse(spark), "fct_mrr_waterfall", source_df, lambda df: df)
    ) == collect_rows(source_df)


def test_sizing_keeps_finer_partition_settings_and_leaves_original_session_unchanged(
    spark,
):
    session = clone_session(
        spark,
        {sizing.SCAN_BYTES_SETTING: "64KB", sizing.INITIAL_PARTITIONS_SETTING: 500},
    )
    original_conf = session.conf.getAll
    sized_session = sizing.create_sized_session(session, [session.range(1)])
    assert sized_session.conf.get(sizing.SCAN_BYTES_SETTING) == "65536"
    assert sized_session.conf.get(sizing.INITIAL_PARTITIONS_SETTING) == "500"
    assert session.conf.getAll == original_conf


def test_input_bytes_handles_special_characters_in_paths(spark, tmp_path):
    folder = tmp_path / "100% größer a+b"
    spark.range(100).write.parquet(str(folder))
    assert input_bytes(spark.read.parquet(str(folder))) == sum(
        file.stat().st_size for file in folder.glob("*.parquet")
    )
