"""Physical plans: broadcasts where sides are checked small, distributed
top-k, pruned scans and no Python outside the steps that need it."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from chanlake.operators import marts
from chanlake.plans import activity, enrichment, history, inputs, reports
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))


def _fact(spark, folder):
    star = inputs.star(spark, folder)
    return marts.fct_messages(inputs.staged(spark, folder), star.channels, star.dates)


def test_fact_joins_broadcast_dimensions(spark):
    plan = plan_of(_fact(spark, tables_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_top_n_queries_use_distributed_top_k(spark):
    folder = tables_dir("sf0.001")
    for df in (reports.recent_messages(spark, folder), reports.search_messages(spark, folder),
               reports.top_detections(spark, folder)):
        df.collect()
        assert "TakeOrderedAndProject" in plan_of(df)


def test_scans_read_only_needed_columns(spark):
    df = reports.list_channels(spark, tables_dir("sf0.001"))
    for schema in read_schemas(marts.channel_totals(inputs.staged(spark, tables_dir("sf0.001")),
                                                      inputs.catalog(spark, tables_dir("sf0.001")))):
        assert "raw" not in schema and "message_text" not in schema
    assert df.count() > 0


def test_no_python_in_warehouse_queries(spark):
    folder = tables_dir("sf0.001")
    for df in (inputs.staged(spark, folder), _fact(spark, folder),
               enrichment.detections(spark, folder), history.current(spark, folder),
               activity.channel_daily_activity(spark, folder)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_channel_filter_reaches_parquet_on_written_fact(spark, tmp_path):
    fact = inputs.star(spark, tables_dir("sf0.001")).fact
    fact.write.parquet(str(tmp_path / "fact"))
    written = spark.read.parquet(str(tmp_path / "fact"))
    explained = written.where(F.col("channel_name") == "x")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(channel_name,x)" in explained
