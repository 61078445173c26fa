"""Physical plans of the row-wise operators: no shuffle, pushed filters, pruned columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions.routing import route_archive_table, route_silver_topic
from tidewater.operators.changes import to_silver
from tidewater.operators.feeds import unified_events
from tidewater.sources.tables import load_registry, read_frames, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_projection_is_narrow_and_pruned(spark, data_dir):
    df = to_silver(read_table(spark, data_dir, "permit_changes"), "silver.tb_cb_lpco")
    plan = plan_of(df)
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "before" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_routing_is_narrow(spark, data_dir):
    frames = read_frames(spark, data_dir).select(route_silver_topic("topic", "silver.", None, "last-segment"),
                                                 route_archive_table("topic"))
    plan = plan_of(frames)
    assert "Exchange" not in plan and "*(1) Project" in plan
    assert "ReadSchema: struct<topic:string>" in plan


def test_feed_unification_is_one_pass_without_shuffle(spark, data_dir):
    plan = plan_of(unified_events(read_frames(spark, data_dir), load_registry(spark, data_dir)))
    assert "Exchange" not in plan
    assert plan.count("MapInArrow") == 1
    assert "PushedFilters: [In(topic" in plan


def test_topic_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(read_frames(spark, data_dir).where(F.col("topic") == "nbe.fx.rates").select("value"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,nbe.fx.rates)]" in plan


def test_latest_per_key_combines_before_the_shuffle(spark, data_dir):
    from tidewater.plans.current_state import current_txns

    plan = plan_of(current_txns(spark, data_dir, ["txn_id", "status"]))
    assert "partial_max_by" in plan
    scan = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "counterparty" not in scan and "status" in scan


def test_blocked_scan_shuffles_the_data_once(spark, data_dir):
    from tidewater.plans.changelog import late_change_report

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(late_change_report(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Join" not in plan
    assert "ReusedExchange" in plan
