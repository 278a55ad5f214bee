"""Reconciliation checks between the topic, the lake and the alert table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import time_value
from tallywatch.operators.alert_history import get_first_stored_alerts
from tallywatch.operators.bounds import latest, time_range
from tallywatch.operators.detection import WINDOW_KEYS, detect
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.schemas import ALERT_TOTAL_TYPE
from tallywatch.session import materialize


def topic_against_lake(published: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Return the published transaction ids whose counts differ between the topic and the lake.

    Transactions that arrived after the lake's last load are not expected yet and are excluded.
    Materializing the topic counts first gives Spark their size, so a small result can be joined
    without shuffling the lake.
    """
    is_due = F.col("arrived_at") <= time_value(latest(lake_rows, "ingested_at"))
    topic_counts = materialize(
        published.filter(is_due & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("topic_copies"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    lake_counts = (
        lake_rows.groupBy("transaction_id")
        .agg(F.count("*").alias("lake_copies"))
        .join(topic_counts, "transaction_id", "left_semi")
    )
    lake_copies = F.coalesce("lake_copies", F.lit(0))
    status = (
        F.when(lake_copies == 0, "missing")
        .when(lake_copies < F.col("topic_copies"), "fewer")
        .otherwise("more")
    )
    return (
        topic_counts.join(lake_counts, "transaction_id", "left")
        .filter(lake_copies != F.col("topic_copies"))
        .select(
            "transaction_id",
            "topic_copies",
            lake_copies.alias("lake_copies"),
            "first_arrived_at",
            status.alias("status"),
        )
    )


def reconcile_alerts_with_lake(
    alerts: DataFrame, lake_rows: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Compare stored alerts with alerts recomputed from the lake, over its ingestion time range."""
    start, end = map(time_value, time_range(lake_rows, "ingested_at"))
    in_range = F.col("window_start").between(rule.window_start(start), end)

    def project(df: DataFrame, prefix: str) -> DataFrame:
        return df.filter(in_range).select(
            *WINDOW_KEYS,
            F.col("total_amount").alias(f"{prefix}_total"),
            F.col("transaction_count").alias(f"{prefix}_count"),
        )

    is_match = (F.col("stored_count") == F.col("replay_count")) & (
        F.col("stored_total") == F.col("replay_total").try_cast(ALERT_TOTAL_TYPE)
    )
    status = (
        F.when(F.col("stored_total").isNull(), "missed")
        .when(F.col("replay_total").isNull(), "unfounded")
        .when(is_match, "equal")
        .otherwise("differs")
    )
    stored = project(get_first_stored_alerts(alerts), "stored")
    replayed = project(detect(lake_rows, rule), "replay")
    return stored.join(replayed, list(WINDOW_KEYS), "full").withColumn("status", status)
