"""Model training and scoring on exported historical data.

The reference SQL covers every column except the model's prediction.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.functions.times import DAY, EPOCH
from tallywatch.models import fraud
from tallywatch.models.anomalies import score_anomalies
from tallywatch.models.forecast import forecast_hourly_volume
from tallywatch.models.scorer import Scorer
from tallywatch.models.segments import segment_accounts
from tallywatch.models.triage import score_alerts
from tallywatch.operators.bounds import latest, filter_loaded_before
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.labels import transaction_labels
from tallywatch.operators.messages import get_valid_transactions
from tallywatch.plans.common_sql import LATEST_LABELS_SUBQUERY, RECORDS_CTE
from tallywatch.plans.topic_run import TopicRun
from tallywatch.session import new_work_dir
from tallywatch.sources.exports import read_export


def alert_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on analyst verdicts and predict each stored alert's probability of confirmation."""
    return score_alerts(
        read_export(spark, data_dir, "stored_alerts"),
        read_export(spark, data_dir, "alert_reviews"),
        new_work_dir(spark, "triage-model"),
    )


LABELLED_ALERTS_SQL = """
SELECT id, (SELECT last(verdict = 'confirmed' ORDER BY reviewed_at, review_id)
            FROM alert_reviews
            WHERE alert_id = id AND verdict IN ('confirmed', 'cleared')) AS label,
       detected_at >= max(detected_at) OVER () - INTERVAL 7 DAY AS held_out
FROM stored_alerts
"""


def transaction_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on dispute outcomes and predict each transaction's fraud probability."""
    return fraud.score_lake(
        read_export(spark, data_dir, "lake_transactions"),
        transaction_labels(read_export(spark, data_dir, "transaction_labels")),
        new_work_dir(spark, "fraud-model"),
    )


LABELLED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, label,
       min(ingested_at) >= (SELECT max(ingested_at) - INTERVAL 48 HOUR FROM lake_transactions)
           AS held_out
FROM lake_transactions LEFT JOIN {LATEST_LABELS_SUBQUERY} USING (transaction_id)
WHERE transaction_id IS NOT NULL GROUP BY transaction_id, label
"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic stream with a saved model trained on lake data that predates the topic.

    Labels are joined to the results only after scoring, for evaluation.
    """
    run = TopicRun(spark, data_dir)
    history = filter_loaded_before(
        read_export(spark, data_dir, "lake_transactions"), run.records
    )
    labels = transaction_labels(read_export(spark, data_dir, "transaction_labels"))
    fraud.train_live_scorer(history, labels).save(f"{run.home}/model")

    scored = fraud.score_live(
        get_valid_transactions(run.decoded), Scorer.load(f"{run.home}/model")
    )
    id_cols = ("partition_no", "record_offset", "transaction_id")
    scores = run.into_parquet(scored.select(*id_cols, "score"))
    return lookup_join(scores, labels, ["transaction_id"], "left").select(
        *id_cols, "label", "score"
    )


LABELLED_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT partition_no, record_offset, transaction_id, label
FROM good LEFT JOIN {LATEST_LABELS_SUBQUERY} USING (transaction_id)
"""


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by transaction frequency and amount."""
    return segment_accounts(read_export(spark, data_dir, "lake_transactions"))


ACCOUNT_FEATURES_SQL = """
SELECT account_id, ln(count(*)) AS log_count, avg(ln(1 + amount)) AS mean_log_amount,
       ln(1 + max(amount)) AS log_max_amount
FROM lake_transactions WHERE account_id IS NOT NULL AND amount > 0 GROUP BY ALL
"""


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly row counts for the last complete day in the lake."""
    transactions = read_export(spark, data_dir, "lake_transactions")
    last_ingested_at = latest(transactions, "ingested_at")
    if last_ingested_at is None:
        return forecast_hourly_volume(transactions, EPOCH.date()).limit(0)
    return forecast_hourly_volume(transactions, (last_ingested_at - DAY).date())


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank one-minute account windows by anomaly score using total, count, categories and hour."""
    return score_anomalies(read_export(spark, data_dir, "lake_transactions"))
