"""Backtest alternative rule settings on historical data before changing the live detector."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.money import round_money
from tallywatch.functions.times import MINUTE, floor_time
from tallywatch.operators.detection import WINDOW_KEYS, assign_windows, detect
from tallywatch.operators.joins import lookup_join
from tallywatch.rule import STANDARD_RULE, Rule


def backtest(
    transactions: DataFrame,
    window_minutes: Sequence[int] = (1, 5, 15, 60),
    thresholds: Sequence[int] = (5_000, 10_000, 20_000, 50_000),
) -> DataFrame:
    """Compute alert metrics for every combination of window length and threshold in one scan.

    Longer windows are rolled up from unrounded per-minute sums. The time range bounds the number
    of those per account, so they can be repartitioned by account once for all window lengths.
    """
    minute_totals = (
        assign_windows(transactions, Rule(window=MINUTE))
        .groupBy(*WINDOW_KEYS)
        .agg(F.sum("amount").alias("amount"))
        .repartition("account_id")
    )
    window_structs = (
        F.struct(
            F.lit(length).alias("length"),
            floor_time("window_start", length * MINUTE).alias("start"),
        )
        for length in window_minutes
    )
    window_totals = (
        minute_totals.select("account_id", "amount", F.inline(F.array(*window_structs)))
        .groupBy("account_id", "length", "start")
        .agg(round_money(F.sum("amount")).alias("total"))
    )

    def aggregate_alerts(threshold: int) -> Column:
        alert_total = F.when(F.col("total") > threshold, F.col("total"))
        return F.struct(
            F.count(alert_total).alias("alerts"), F.sum(alert_total).alias("volume")
        )

    account_stats = window_totals.groupBy("account_id", "length").agg(
        F.count("*").alias("windows"),
        F.array(*map(aggregate_alerts, thresholds)).alias("loads"),
    )

    def evaluate(length: int, threshold: int) -> Column:
        matches_length = F.col("length") == length
        alert_stats = F.when(
            matches_length, F.col("loads")[thresholds.index(threshold)]
        )
        return F.struct(
            F.lit(length).alias("window_minutes"),
            F.lit(threshold).alias("threshold"),
            sum_or_zero(F.when(matches_length, F.col("windows"))).alias("window_count"),
            sum_or_zero(alert_stats["alerts"]).alias("alert_count"),
            F.count_if(alert_stats["alerts"] > 0).alias("accounts_flagged"),
            sum_or_zero(alert_stats["volume"]).alias("at_risk_volume"),
        )

    grid = F.array(
        *(
            evaluate(length, threshold)
            for length in window_minutes
            for threshold in thresholds
        )
    )
    return account_stats.agg(grid.alias("grid")).select(F.inline("grid"))


def precision_recall(
    transactions: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[int] = (2_500, 5_000, 10_000, 20_000, 50_000),
    rule: Rule = STANDARD_RULE,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per threshold on labelled transactions.

    A transaction id is flagged if any of its rows falls in a window above the threshold.
    """
    payments = assign_windows(transactions, rule).select("transaction_id", *WINDOW_KEYS)
    labelled = lookup_join(payments, labels, ["transaction_id"])
    min_threshold = min(thresholds)
    alert_windows = detect(transactions, replace(rule, threshold=min_threshold))
    max_totals = (
        lookup_join(labelled, alert_windows, WINDOW_KEYS, "left")
        .groupBy("transaction_id", "label")
        .agg(F.coalesce(F.max("total_amount"), F.lit(min_threshold)).alias("peak"))
    )

    def evaluate(threshold: int) -> Column:
        is_fraud = F.col("label")
        is_flagged = F.col("peak") > threshold
        true_positives = F.count_if(is_flagged & is_fraud)
        return F.struct(
            F.lit(threshold).alias("threshold"),
            true_positives.alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
            F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
            F.count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias(
                "precision_rate"
            ),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("recall_rate"),
        )

    return max_totals.agg(F.array(*map(evaluate, thresholds)).alias("grid")).select(
        F.inline("grid")
    )


def compare_arrival_and_event_time(
    published: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Return the windows that alert by arrival time, event time or both, with both totals."""
    time_structs = (
        F.struct(
            F.lit(time_col == "arrived_at").alias("by_arrival"),
            F.col(time_col).alias("time"),
        )
        for time_col in ("arrived_at", "event_time")
    )
    unpivoted = published.select(
        "account_id", "amount", F.inline(F.array(*time_structs))
    )

    def sum_amount_if(condition: Column) -> Column:
        return round_money(F.sum(F.when(condition, F.col("amount"))))

    arrival_alert = rule.exceeded_by("arrival_total")
    event_alert = rule.exceeded_by("event_total")
    status = (
        F.when(arrival_alert & event_alert, "both")
        .when(arrival_alert, "arrival_only")
        .otherwise("event_only")
    )
    return (
        unpivoted.filter(F.col("time").isNotNull())
        .groupBy("account_id", rule.window_start("time").alias("window_start"))
        .agg(
            sum_amount_if(F.col("by_arrival")).alias("arrival_total"),
            sum_amount_if(~F.col("by_arrival")).alias("event_total"),
        )
        .filter(arrival_alert | event_alert)
        .withColumn("status", status)
    )
