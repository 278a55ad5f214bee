"""Alert investigation: transaction evidence, merchant category summaries and account profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.money import round_money
from tallywatch.functions.times import SECOND, floor_time
from tallywatch.operators.detection import WINDOW_KEYS, assign_windows, detect
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.running import SUM, with_running_aggregates
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.session import materialize


def get_alert_evidence(
    transactions: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Return the transactions in each alerting window with their running totals.

    Transactions with the same event time share a running total. ``is_tipping`` marks those at
    the first timestamp where it exceeds the threshold.
    """
    alerts = detect(transactions, rule).select(*WINDOW_KEYS, "total_amount")
    payments = assign_windows(transactions, rule).select(
        *WINDOW_KEYS, "transaction_id", "event_time", "amount"
    )
    flagged_payments = materialize(lookup_join(payments, alerts, WINDOW_KEYS))

    keys = [*WINDOW_KEYS, "event_time"]
    running_totals = with_running_aggregates(
        flagged_payments.groupBy(*keys).agg(F.sum("amount").alias("running_total")),
        WINDOW_KEYS,
        ["event_time"],
        [floor_time("event_time", SECOND)],
        {"running_total": SUM},
    ).withColumn("running_total", round_money("running_total"))

    # For a borderline alert, rounding can keep the time-ordered sum from exceeding the threshold.
    first_breach_time = F.min(
        F.when(rule.exceeded_by("running_total"), F.col("event_time"))
    )
    first_breaches = running_totals.groupBy(*WINDOW_KEYS).agg(
        F.coalesce(first_breach_time, F.max("event_time")).alias("event_time"),
        F.lit(True).alias("is_tipping"),
    )
    marked_totals = running_totals.join(first_breaches, keys, "left").fillna(
        {"is_tipping": False}
    )
    return lookup_join(flagged_payments, marked_totals, keys).select(
        *payments.columns, "running_total", "total_amount", "is_tipping"
    )


def summarize_flagged_by_category(
    transactions: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Summarize transaction counts and amounts in alerting windows by merchant category."""
    category_totals = (
        assign_windows(transactions, rule)
        .groupBy(*WINDOW_KEYS, "merchant_category")
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    alerts = detect(transactions, rule).select(
        *WINDOW_KEYS, F.lit(True).alias("alerts")
    )
    return (
        lookup_join(category_totals, alerts, WINDOW_KEYS, "left")
        .groupBy("merchant_category")
        .agg(
            F.sum("rows").alias("transaction_count"),
            sum_or_zero(F.when(F.col("alerts"), F.col("rows"))).alias("flagged_count"),
            sum_or_zero(F.when(F.col("alerts"), F.col("amount"))).alias(
                "flagged_amount"
            ),
            F.count("alerts").alias("alert_count"),
        )
    )


def build_account_profiles(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build one row of spending and alert statistics for each account in either table."""
    valid_df = transactions.filter(F.col("account_id").isNotNull())
    daily_stats = valid_df.groupBy(
        "account_id", F.to_date("event_time").alias("day")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("amount").alias("amount"),
        F.max("amount").alias("largest"),
        F.max("event_time").alias("event_time"),
    )
    frequency_sort_key = F.struct(-F.col("count"), "merchant_category")
    top_categories = (
        valid_df.filter(F.col("merchant_category").isNotNull())
        .groupBy("account_id", "merchant_category")
        .count()
        .groupBy("account_id")
        .agg(F.min(frequency_sort_key)["merchant_category"].alias("top_category"))
    )
    detections = alerts.select("account_id", "detected_at")
    return (
        daily_stats.unionByName(detections, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            sum_or_zero("rows").alias("transaction_count"),
            round_money(sum_or_zero("amount")).alias("amount_sum"),
            F.max("largest").alias("largest_amount"),
            F.count("day").alias("active_days"),
            F.max("event_time").alias("last_event_time"),
            F.count("detected_at").alias("alert_count"),
            F.max("detected_at").alias("last_detected"),
        )
        .join(top_categories, "account_id", "left")
        .select(
            "account_id",
            "transaction_count",
            "amount_sum",
            "largest_amount",
            "active_days",
            "last_event_time",
            "top_category",
            "alert_count",
            "last_detected",
        )
    )
