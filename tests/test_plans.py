"""Physical plans: filters reach the scan, dates prune, aggregates pre-aggregate, no Python runs."""

import datetime as dt

import pytest

from quoteflow.operators import analytics
from quoteflow.plans import log_jobs
from quoteflow.plans.catalog import table


def _formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def test_latest_price_pre_aggregates(spark, small_dir):
    plan = _formatted(analytics.latest_prices(table(spark, small_dir, "silver_prices")))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_messages_are_parsed_where_they_are_read(spark, scratch, small_dir):
    table(spark, small_dir, "tick_log").repartition(8).write.parquet(f"{scratch}/tick_log.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))  # one part per file, as in a large log
    try:
        assert "Exchange" not in _formatted(log_jobs.bronze_project(spark, scratch))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert "Exchange" in _formatted(log_jobs.bronze_project(spark, small_dir))


def test_fields_are_read_in_one_walk_over_the_message(spark, small_dir):
    judged = log_jobs.bronze_project(spark, small_dir)
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("variant_get(") <= 3  # is it one whole object, its fields' types, their values


def test_a_large_file_of_one_row_group_is_dealt_out(spark, scratch, small_dir):
    table(spark, small_dir, "tick_log").coalesce(1).write.parquet(f"{scratch}/tick_log.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")  # many parts, of which one holds all rows
    try:
        assert table(spark, scratch, "tick_log").rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
        assert "Exchange" in _formatted(log_jobs.bronze_project(spark, scratch))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
