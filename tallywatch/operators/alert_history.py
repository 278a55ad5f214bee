"""Alert history analysis: deduplication, upserts, episode grouping and repeat offenders."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.times import MINUTE, floor_time
from tallywatch.operators.detection import WINDOW_KEYS
from tallywatch.schemas import ACCOUNT_VOLUME_TYPE, ALERT, STORED_ALERT


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the first stored alert per account and window, and add duplicate statistics.

    ``removed_rows`` counts the duplicates, ``overstated_volume`` sums their totals, and
    ``conflicting`` indicates whether any of them has a different total or count.
    """
    value_cols = (
        "id",
        "total_amount",
        "transaction_count",
        "window_end",
        "detected_at",
    )
    has_conflict = (F.min("total_amount") < F.max("total_amount")) | (
        F.min("transaction_count") < F.max("transaction_count")
    )
    overstated_volume = F.col("all_volume") - F.col("total_amount")
    return (
        alerts.groupBy(*WINDOW_KEYS)
        .agg(
            F.min(F.struct(*value_cols)).alias("first"),
            (F.count("*") - 1).alias("removed_rows"),
            F.sum("total_amount").alias("all_volume"),
            has_conflict.alias("conflicting"),
        )
        .select("*", "first.*")
        .select(
            *STORED_ALERT.names,
            "removed_rows",
            overstated_volume.cast(ACCOUNT_VOLUME_TYPE).alias("overstated_volume"),
            "conflicting",
        )
    )


def get_first_stored_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alert with the lowest id for each account and window."""
    return deduplicate_alerts(alerts).select(*STORED_ALERT.names)


def report_duplicates(deduplicated_alerts: DataFrame) -> DataFrame:
    """Return the windows from ``deduplicate_alerts`` that were stored more than once."""
    return deduplicated_alerts.filter(F.col("removed_rows") > 0).select(
        *WINDOW_KEYS,
        F.col("id").alias("kept_id"),
        "removed_rows",
        "overstated_volume",
        "conflicting",
    )


def merge_latest_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming alerts, keeping the latest detected version per account and window.

    Ties go to the stored row, so the merge is idempotent. The ``outcome`` column is
    ``kept``, ``updated`` or ``inserted``.
    """
    versions = stored.select(*ALERT.names, F.lit(True).alias("is_stored")).unionByName(
        incoming.select(*ALERT.names, F.lit(False).alias("is_stored"))
    )
    order_cols = (
        "detected_at",
        "is_stored",
        "total_amount",
        "transaction_count",
        "window_end",
    )
    outcome = (
        F.when(F.col("is_stored"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        versions.groupBy(*WINDOW_KEYS)
        .agg(
            F.max(F.struct(*order_cols)).alias("winner"),
            F.max("is_stored").alias("was_stored"),
        )
        .select("*", "winner.*")
        .select(*ALERT.names, outcome.alias("outcome"))
    )


def group_into_episodes(alerts: DataFrame, gap: timedelta = MINUTE) -> DataFrame:
    """Sessionize each account's alerts into episodes, with at most ``gap`` between alert starts.

    Alerts in the same ``gap``-sized time bucket always share an episode and are pre-aggregated.
    The per-account sort is therefore bounded by the time range, regardless of the alert count.
    """
    bucket_stats = (
        get_first_stored_alerts(alerts)
        .groupBy("account_id", floor_time("window_start", gap).alias("period"))
        .agg(
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
            F.max("window_end").alias("last_end"),
            F.count("*").alias("alerts"),
            F.sum("total_amount").alias("volume"),
            F.max("total_amount").alias("peak"),
            F.sum("transaction_count").alias("transactions"),
        )
    )
    window_spec = Window.partitionBy("account_id").orderBy("period")
    within_gap = F.col("first_start") <= F.lag("last_start").over(window_spec) + gap
    return (
        bucket_stats.withColumn(
            "opens_at", F.when(within_gap, None).otherwise(F.col("first_start"))
        )
        .withColumn("episode_start", F.max("opens_at").over(window_spec))
        .groupBy("account_id", "episode_start")
        .agg(
            F.max("last_end").alias("episode_end"),
            F.sum("alerts").alias("alert_count"),
            F.sum("volume").cast(ACCOUNT_VOLUME_TYPE).alias("at_risk_volume"),
            F.max("peak").alias("peak_total"),
            F.sum("transactions").alias("total_transactions"),
        )
    )


def summarize_repeat_offenders(alerts: DataFrame, recent_days: int = 7) -> DataFrame:
    """Count flagged accounts per date, broken down by time since their previous alert, if any."""
    flagged = alerts.select(
        "account_id", F.to_date("detected_at").alias("alert_date")
    ).distinct()
    prev_date = F.lag("alert_date").over(
        Window.partitionBy("account_id").orderBy("alert_date")
    )
    days_since = F.col("days_since")
    return (
        flagged.withColumn("days_since", F.datediff("alert_date", prev_date))
        .groupBy("alert_date")
        .agg(
            F.count("*").alias("accounts_flagged"),
            F.count_if(days_since.isNull()).alias("first_time"),
            F.count_if(days_since <= recent_days).alias("recent"),
            F.count_if(days_since > recent_days).alias("returned"),
        )
    )
