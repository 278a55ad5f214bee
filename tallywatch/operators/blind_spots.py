"""Checks for false negatives and false positives of the fixed-window, fixed-threshold rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.money import round_money
from tallywatch.functions.times import MICROSECOND
from tallywatch.operators.detection import (
    WINDOW_KEYS,
    assign_windows,
    aggregate_windows,
)
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.running import SUM, aggregate_time_ranges
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.session import materialize

# Visible ASCII characters and their full-width forms, which are at a fixed code point offset.
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(char) + 0xFEE0) for char in _ASCII)


def find_rolling_window_misses(
    transactions: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Find event times where the rolling total exceeds the threshold but no alert is raised.

    Each rolling window ends at a transaction, and neither fixed window it overlaps has an alert.
    Only windows whose payments could reach the threshold are evaluated at row level.
    """
    payments = assign_windows(transactions, rule).select(
        *WINDOW_KEYS, "event_time", "amount"
    )
    timestamp_totals = materialize(
        lookup_join(payments, _candidate_burst_windows(transactions, rule), WINDOW_KEYS)
        .groupBy("account_id", "event_time", "may_end_burst")
        .agg(
            F.sum("amount").alias("rolling_total"), F.count("*").alias("rolling_count")
        )
    )
    rolling_totals = aggregate_time_ranges(
        timestamp_totals,
        timestamp_totals.filter("may_end_burst"),
        ["account_id"],
        "event_time",
        start=MICROSECOND - rule.window,
        length=rule.window,
        folds={"rolling_total": SUM, "rolling_count": SUM},
    )
    rounded_totals = rolling_totals.withColumn(
        "rolling_total", round_money("rolling_total")
    )
    return rounded_totals.filter(rule.exceeded_by("rolling_total"))


def _candidate_burst_windows(transactions: DataFrame, rule: Rule) -> DataFrame:
    """Return the windows where an undetected burst may end, plus the window preceding each."""
    start = F.col("window_start")
    totals = aggregate_windows(
        transactions, rule, [_sum_where(F.col("amount") > 0).alias("gross")]
    )
    end_windows = (
        totals.withColumn(
            "window_start", F.explode(F.array(start, start + rule.window))
        )
        .groupBy(*WINDOW_KEYS)
        .agg(F.sum("gross").alias("gross"), F.max("total_amount").alias("larger_total"))
        # Allow a one-cent tolerance for rounding.
        .filter(
            rule.exceeded_by(F.col("gross") + 0.01) & ~rule.exceeded_by("larger_total")
        )
    )
    starts = F.posexplode(F.array(start, start - rule.window)).alias(
        "steps_back", "window_start"
    )
    return (
        end_windows.select("account_id", starts)
        .groupBy(*WINDOW_KEYS)
        .agg((F.min("steps_back") == 0).alias("may_end_burst"))
    )


def find_refund_masked_windows(
    transactions: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Find windows that exceed the threshold before refunds but not after."""
    is_refund = F.col("amount") < 0
    agg_exprs = [
        round_money(_sum_where(F.col("amount") > 0)).alias("gross_total"),
        round_money(_sum_where(is_refund)).alias("refund_total"),
        F.count_if(is_refund).cast("int").alias("refund_count"),
    ]
    return (
        aggregate_windows(transactions, rule, agg_exprs)
        .filter(rule.exceeded_by("gross_total") & ~rule.exceeded_by("total_amount"))
        .select(
            *WINDOW_KEYS,
            "gross_total",
            "refund_total",
            F.col("total_amount").alias("net_total"),
            "refund_count",
            "transaction_count",
        )
    )


def find_near_threshold_accounts(
    transactions: DataFrame,
    rule: Rule = STANDARD_RULE,
    margin: float = 1_000.0,
    min_windows: int = 3,
) -> DataFrame:
    """Find accounts with several window totals in one day at most ``margin`` below threshold."""
    is_near = F.col("total_amount").between(rule.threshold - margin, rule.threshold)
    near_window_start = F.when(is_near, F.col("window_start"))
    return (
        aggregate_windows(transactions, rule)
        .filter(F.col("total_amount") >= rule.threshold - margin)
        .groupBy("account_id", F.to_date("window_start").alias("event_date"))
        .agg(
            F.count_if(is_near).alias("near_windows"),
            F.sum(F.when(is_near, F.col("total_amount"))).alias("near_volume"),
            F.min(near_window_start).alias("first_window"),
            F.max(near_window_start).alias("last_window"),
            F.count_if(rule.exceeded_by("total_amount")).alias("alert_count"),
        )
        .filter(F.col("near_windows") >= min_windows)
    )


def find_alerts_with_duplicates(
    transactions: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Find alerts with duplicate transaction ids and compute their deduplicated totals."""
    is_null_id = F.col("transaction_id").isNull()
    totals_by_id = (
        assign_windows(transactions, rule)
        .groupBy(*WINDOW_KEYS, "transaction_id")
        .agg(
            F.sum("amount").alias("all_copies"),
            F.when(is_null_id, F.sum("amount"))
            .otherwise(F.max("amount"))
            .alias("one_copy"),
            F.when(is_null_id, 0).otherwise(F.count("*") - 1).alias("surplus"),
        )
    )
    return (
        totals_by_id.groupBy(*WINDOW_KEYS)
        .agg(
            round_money(F.sum("all_copies")).alias("total_amount"),
            round_money(F.sum("one_copy")).alias("deduplicated_total"),
            F.sum("surplus").alias("surplus_rows"),
        )
        .filter(rule.exceeded_by("total_amount") & (F.col("surplus_rows") > 0))
        .withColumn("still_alerts", rule.exceeded_by("deduplicated_total"))
    )


def find_lookalike_accounts(transactions: DataFrame) -> DataFrame:
    """Find account ids with multiple spellings, which the rule treats as separate accounts.

    Ids are matched after normalizing case, surrounding spaces and full-width characters.
    ``stray_transactions`` counts the rows that do not use the most common spelling.
    """
    normalized_id = F.upper(F.trim(F.translate("account_id", _FULL_WIDTH, _ASCII)))
    frequency_sort_key = F.struct(-F.col("count"), "account_id")
    return (
        transactions.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .count()
        .groupBy(normalized_id.alias("plain_account_id"))
        .agg(
            F.count("*").alias("spellings"),
            F.min(frequency_sort_key)["account_id"].alias("usual_spelling"),
            F.sum("count").alias("transaction_count"),
            (F.sum("count") - F.max("count")).alias("stray_transactions"),
        )
        .filter(F.col("spellings") > 1)
    )


def _sum_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("amount")))
