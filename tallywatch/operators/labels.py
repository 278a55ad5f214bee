"""Resolve duplicate or conflicting disputes and reviews into one label per transaction or alert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONFIRMED = "confirmed"
CLEARED = "cleared"


def transaction_labels(outcomes: DataFrame) -> DataFrame:
    """Label each transaction id with its latest non-null outcome, resolving ties as fraud."""
    return (
        outcomes.filter(F.col("is_fraud").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.max("labelled_at")
            .eqNullSafe(F.max(F.when(F.col("is_fraud"), F.col("labelled_at"))))
            .alias("label")
        )
    )


def get_alert_labels(reviews: DataFrame) -> DataFrame:
    """Label each alert ``id`` by whether its latest conclusive review confirmed it."""
    review = F.struct(
        "reviewed_at", "review_id", (F.col("verdict") == CONFIRMED).alias("label")
    )
    return (
        reviews.filter(F.col("verdict").isin(CONFIRMED, CLEARED))
        .groupBy(F.col("alert_id").alias("id"))
        .agg(F.max(review)["label"].alias("label"))
    )


def get_confirmed_accounts(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the accounts with an alert confirmed by at least one review."""
    confirmed = reviews.filter(F.col("verdict") == CONFIRMED).select(
        F.col("alert_id").alias("id")
    )
    return alerts.join(confirmed.distinct(), "id").select("account_id").distinct()
