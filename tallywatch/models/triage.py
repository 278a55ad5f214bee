"""Prioritise alerts for review by predicting which ones analysts will confirm."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.columns import magnitude_bucket, signed_log
from tallywatch.functions.times import time_value
from tallywatch.models.scorer import time_of_day, train_and_score
from tallywatch.operators.bounds import latest
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.labels import get_alert_labels
from tallywatch.session import materialize

# Pseudo-count that smooths each account's confirmation rate towards the global rate.
_PRIOR_WEIGHT = 10
_NUM_FOLDS = 5


def score_alerts(
    alerts: DataFrame,
    reviews: DataFrame,
    folder: str,
    holdout_period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Train a model and return ``label``, ``held_out`` and ``score`` per alert ``id``.

    Alerts from the last ``holdout_period`` are used for evaluation; their reviews affect no score.
    """
    cutoff = time_value(latest(alerts, "detected_at")) - holdout_period
    labelled = materialize(
        alerts.join(get_alert_labels(reviews), "id", "left").withColumn(
            "held_out", F.col("detected_at") >= cutoff
        )
    )
    features = {
        "size": signed_log("total_amount"),
        "count_band": magnitude_bucket("transaction_count", 2).cast("string"),
        "account_record": F.col("account_record"),
        **time_of_day("window_start"),
    }
    featurized = _with_account_target_encoding(labelled).withColumns(features)
    return train_and_score(featurized, "id", list(features), folder)


def _with_account_target_encoding(labelled: DataFrame) -> DataFrame:
    """Add ``account_record``, the account's smoothed confirmation rate minus the global rate.

    The encoding is computed out-of-fold to avoid target leakage from an alert's own label.
    """
    df = labelled.withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(_NUM_FOLDS)))
    training_data = df.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    global_rate = (
        training_data.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    )

    def encode_out_of_fold(fold: int) -> Column:
        residual = F.when(
            F.col("fold") != fold, F.col("label").cast("double") - global_rate
        )
        return F.sum(residual) / (F.count(residual) + _PRIOR_WEIGHT)

    encodings = training_data.groupBy("account_id").agg(
        F.array(*map(encode_out_of_fold, range(_NUM_FOLDS))).alias("records")
    )
    encoding = F.coalesce(F.get("records", F.col("fold").cast("int")), F.lit(0.0))
    return lookup_join(df, encodings, ["account_id"], "left").withColumn(
        "account_record", encoding
    )
