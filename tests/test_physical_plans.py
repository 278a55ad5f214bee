"""Tests for physical plan properties that only matter at scale."""

from contextlib import ExitStack
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallywatch.operators.joins import lookup_join
from tallywatch.operators.running import SUM, aggregate_time_ranges
from tallywatch.plans import dashboard, estimates, history, messages
from tallywatch.session import materialize, setting
from tallywatch.streaming import follow_up
from tests.support import alert, make_alerts_df, executed_plan, rows


def test_detection_prunes_columns_and_shuffles_partial_sums_once(spark, sample_export):
    plan = executed_plan(history.fraud_alerts(spark, sample_export))
    assert (
        "ReadSchema: struct<account_id:string,amount:double,event_time:timestamp>"
        in plan
    )
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan


def test_dashboard_time_filter_is_pushed_down_to_parquet(spark, sample_export):
    plan = executed_plan(dashboard.dashboard_totals(spark, sample_export))
    assert "GreaterThanOrEqual(detected_at" in plan


def test_decoding_avoids_python_udfs_shuffles_and_redundant_parsing(
    spark, sample_export
):
    plan = executed_plan(messages.decode_transactions(spark, sample_export))
    expected_parse_count = 2
    assert plan.count("from_json") == expected_parse_count
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [dashboard.top_accounts_per_hour, estimates.sample_windows_for_review]
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, sample_export, query):
    plan_lines = executed_plan(query(spark, sample_export)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_to_own_aggregate_splits_skewed_partition(spark, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.rand(1).alias("value")
    )
    totals = df.groupBy("key").agg(F.sum("value").alias("total"))
    with ExitStack() as stack:
        for name, value in skew_join_conf.items():
            stack.enter_context(setting(spark, name, value))
        joined = lookup_join(df, totals, ["key"], how)
        assert "skew=true" in executed_plan(joined.groupBy("key").sum())


def test_follow_up_does_not_broadcast_alerts(spark):
    alerts = make_alerts_df(spark, [alert(i, 400 * i) for i in range(3)])
    due = alerts.select("id", "account_id", F.col("detected_at").alias("time"))
    totals = follow_up._aggregate_follow_ups(
        due, due.withColumn("amount", F.lit(5.0)), timedelta(minutes=10)
    )
    assert "BroadcastExchange" not in executed_plan(totals)
    assert sorted(rows(totals, "id", "later_amount")) == [(0, 5.0), (1, 5.0)]


def test_time_range_totals_do_not_broadcast_partial_aggregates(spark):
    alerts = make_alerts_df(spark, [alert(i, 20 * i) for i in range(4)])
    totals = aggregate_time_ranges(
        alerts,
        alerts,
        ["account_id"],
        "detected_at",
        start=timedelta(0),
        length=timedelta(minutes=1),
        folds={"transaction_count": SUM},
    )
    assert "BroadcastExchange" not in executed_plan(totals)
    assert rows(totals.orderBy("detected_at"), "transaction_count") == [
        (6,),
        (6,),
        (4,),
        (2,),
    ]
