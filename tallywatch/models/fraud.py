"""Transaction-level fraud scoring, trained on dispute outcomes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.columns import magnitude_bucket
from tallywatch.functions.money import currency_code
from tallywatch.functions.times import MINUTE, to_micros, time_value
from tallywatch.models.scorer import Scorer, time_of_day, train_and_score
from tallywatch.operators.bounds import latest
from tallywatch.operators.detection import WINDOW_KEYS, assign_windows
from tallywatch.operators.joins import lookup_join
from tallywatch.rule import Rule
from tallywatch.session import materialize

_MINUTE_RULE = Rule(window=MINUTE)
_ACTIVITY_LOOKBACK = 10 * MINUTE
_TINY_AMOUNT = 5.0


def payment_features() -> dict[str, Column]:
    """Return the per-transaction features: amount, currency, category and time of day."""
    return {
        "amount_band": magnitude_bucket(F.coalesce("amount", F.lit(0.0)), 1).cast(
            "string"
        ),
        "currency_code": currency_code("currency"),
        "category": F.lower(F.trim("merchant_category")),
        **time_of_day("event_time"),
    }


def score_lake(
    transactions: DataFrame,
    labels: DataFrame,
    folder: str,
    holdout_period: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Train a model and return ``label``, ``held_out`` and ``score`` per ``transaction_id``.

    Features come from each id's earliest row and its account's preceding activity. Ids first
    ingested in the last ``holdout_period`` are used for evaluation; their labels affect no score.
    """
    cutoff = time_value(latest(transactions, "ingested_at")) - holdout_period
    version = F.struct(
        "ingested_at",
        "event_time",
        "amount",
        "account_id",
        "currency",
        "merchant_category",
    )
    first_versions = materialize(
        transactions.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(version).alias("first"))
        .join(labels, "transaction_id", "left")
        .select("transaction_id", "label", "first.*")
        .withColumn("held_out", F.col("ingested_at") >= cutoff)
    )
    activity = _recent_activity(first_versions)
    features = payment_features() | {
        name: magnitude_bucket(F.coalesce(name, F.lit(0)), 1).cast("string")
        for name in activity.drop(*WINDOW_KEYS).columns
    }
    windowed = first_versions.withColumn(
        "window_start", _MINUTE_RULE.window_start("event_time")
    )
    featurized = (
        lookup_join(windowed, activity, WINDOW_KEYS, "left")
        .withColumns(features)
        .select("transaction_id", "label", "held_out", *features)
    )
    return train_and_score(
        materialize(featurized), "transaction_id", list(features), folder
    )


def train_live_scorer(history: DataFrame, labels: DataFrame) -> Scorer:
    """Train a model on per-transaction features only, so that stream scoring is stateless."""
    features = payment_features()
    examples = lookup_join(history, labels, ["transaction_id"]).withColumns(features)
    return Scorer.train(examples, list(features))


def score_live(transactions: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``score`` to a batch or streaming DataFrame using a model from ``train_live_scorer``."""
    scored = scorer.score(transactions.withColumns(payment_features()))
    return scored.select(*transactions.columns, "score")


def _recent_activity(transactions: DataFrame) -> DataFrame:
    """Compute rolling payment totals per account and minute, excluding the current minute.

    Minutes with no payments in the lookback are dropped. Rows are aggregated per minute before
    sorting, so the time range bounds the partition size even for the busiest account.
    """
    is_tiny = (F.col("amount") > 0) & (F.col("amount") <= _TINY_AMOUNT)
    aggregations = {
        "recent_payments": F.count("*"),
        "recent_tiny_payments": F.count_if(is_tiny),
        "recent_spending": F.sum("amount"),
    }
    lookback_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_micros("window_start"))
        .rangeBetween(-to_micros(_ACTIVITY_LOOKBACK), -1)
    )
    return (
        assign_windows(transactions, _MINUTE_RULE)
        .groupBy(*WINDOW_KEYS)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumns({name: F.sum(name).over(lookback_window) for name in aggregations})
        .filter(F.col("recent_payments") > 0)
    )
