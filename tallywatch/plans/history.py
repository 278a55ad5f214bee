"""Batch detection on historical lake data, with backtests of alternative rule settings."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.jobs.restatement import WindowLedger
from tallywatch.operators import detection, investigation, tuning
from tallywatch.operators.labels import transaction_labels
from tallywatch.operators.messages import decode_records, get_valid_transactions
from tallywatch.plans.common_sql import (
    LAKE_MINUTES_CTE,
    LATEST_LABELS_SUBQUERY,
    RECORDS_CTE,
    minute_totals_sql,
    rounded,
)
from tallywatch.session import new_work_dir
from tallywatch.sources.exports import read_export


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per account and one-minute window, without applying a threshold."""
    return detection.aggregate_windows(
        read_export(spark, data_dir, "lake_transactions")
    )


WINDOW_TOTALS_SQL = f"WITH {LAKE_MINUTES_CTE} SELECT * FROM minutes"


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect all alerts in the lake, including those that do not fit the alert table's schema."""
    return detection.detect(read_export(spark, data_dir, "lake_transactions"))


FRAUD_ALERTS_SQL = f"""
WITH {LAKE_MINUTES_CTE}
SELECT account_id, total_amount, transaction_count, window_start, window_end,
       window_end AS detected_at
FROM minutes WHERE total_amount > 10000
"""


def restate_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load window totals in daily increments and return those restated by late-arriving rows."""
    ledger = WindowLedger(spark, new_work_dir(spark, "ledger"))
    ledger.load(read_export(spark, data_dir, "lake_transactions"))
    return ledger.restatements()


RESTATEMENTS_SQL = f"""
WITH {LAKE_MINUTES_CTE},
late AS (
    SELECT account_id, window_start, ingested_at::DATE AS load_date, count(*) AS added_rows
    FROM payments WHERE ingested_at::DATE > window_start::DATE GROUP BY ALL),
restated AS (
    SELECT account_id, window_start, load_date, added_rows,
           {rounded("sum(amount) FILTER (ingested_at::DATE < load_date)")} AS old_total,
           {rounded("sum(amount) FILTER (ingested_at::DATE <= load_date)")} AS new_total
    FROM late JOIN payments USING (account_id, window_start) GROUP BY ALL)
SELECT *, CASE WHEN old_total > 10000 AND new_total > 10000 THEN 'revised'
               WHEN old_total > 10000 THEN 'withdrawn'
               WHEN new_total > 10000 THEN 'raised' ELSE 'none' END AS effect
FROM restated
"""


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's transactions, marking when the running total crossed the threshold."""
    return investigation.get_alert_evidence(
        read_export(spark, data_dir, "lake_transactions")
    )


EVIDENCE_SQL = f"""
WITH {LAKE_MINUTES_CTE},
flagged AS (
    SELECT account_id, window_start, transaction_id, event_time, amount,
           {rounded("sum(amount) OVER so_far")} AS running_total, total_amount
    FROM payments JOIN minutes USING (account_id, window_start) WHERE total_amount > 10000
    WINDOW so_far AS (PARTITION BY account_id, window_start ORDER BY event_time))
SELECT *, event_time = min(event_time) FILTER (running_total > 10000)
                       OVER (PARTITION BY account_id, window_start) AS is_tipping
FROM flagged
"""


def at_risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume in flagged windows by merchant category."""
    return investigation.summarize_flagged_by_category(
        read_export(spark, data_dir, "lake_transactions")
    )


FLAGGED_BY_CATEGORY_SQL = f"""
WITH {LAKE_MINUTES_CTE}
SELECT merchant_category, count(*) AS transaction_count,
       count(*) FILTER (total_amount > 10000) AS flagged_count,
       coalesce(sum(amount) FILTER (total_amount > 10000), 0) AS flagged_amount,
       count(DISTINCT (account_id, window_start)) FILTER (total_amount > 10000) AS alert_count
FROM payments JOIN minutes USING (account_id, window_start) GROUP BY ALL
"""


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert volume across four window durations and four thresholds."""
    return tuning.backtest(read_export(spark, data_dir, "lake_transactions"))


BACKTEST_SQL = f"""
WITH {LAKE_MINUTES_CTE},
totals AS (
    SELECT window_minutes, account_id, {rounded("sum(amount)")} AS total
    FROM (SELECT *, unnest([1, 5, 15, 60]) AS window_minutes FROM payments)
    GROUP BY window_minutes, account_id, time_bucket(to_minutes(window_minutes), event_time)),
settings AS (
    SELECT *, unnest([5000, 10000, 20000, 50000]) AS threshold
    FROM (SELECT unnest([1, 5, 15, 60]) AS window_minutes))
SELECT window_minutes, threshold, count(total) AS window_count,
       count(*) FILTER (total > threshold) AS alert_count,
       count(DISTINCT account_id) FILTER (total > threshold) AS accounts_flagged,
       coalesce(sum(total) FILTER (total > threshold), 0) AS at_risk_volume
FROM settings LEFT JOIN totals USING (window_minutes) GROUP BY ALL
"""


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule's precision and recall against dispute outcomes at five thresholds."""
    labels = transaction_labels(read_export(spark, data_dir, "transaction_labels"))
    return tuning.precision_recall(
        read_export(spark, data_dir, "lake_transactions"), labels
    )


PRECISION_RECALL_SQL = f"""
WITH {LAKE_MINUTES_CTE},
outcomes (transaction_id, fraud) AS {LATEST_LABELS_SUBQUERY},
peaks AS (
    SELECT fraud, max(total_amount) AS peak
    FROM payments JOIN minutes USING (account_id, window_start) JOIN outcomes USING (transaction_id)
    GROUP BY transaction_id, fraud)
SELECT threshold,
       (SELECT count(*) FROM peaks WHERE peak > threshold AND fraud) AS true_positives,
       (SELECT count(*) FROM peaks WHERE peak > threshold AND NOT fraud) AS false_positives,
       (SELECT count(*) FROM peaks WHERE peak <= threshold AND fraud) AS false_negatives,
       (SELECT count(*) FROM peaks WHERE peak <= threshold AND NOT fraud) AS true_negatives,
       (SELECT avg(fraud::INT) FROM peaks WHERE peak > threshold) AS precision_rate,
       (SELECT avg((peak > threshold)::INT) FROM peaks WHERE fraud) AS recall_rate
FROM (SELECT unnest([2500, 5000, 10000, 20000, 50000]) AS threshold)
"""


def compare_alert_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the alerts produced by arrival-time and event-time windowing."""
    records = read_export(spark, data_dir, "topic_records")
    return tuning.compare_arrival_and_event_time(
        get_valid_transactions(decode_records(records))
    )


ARRIVAL_VS_EVENT_TIME_SQL = f"""
WITH {RECORDS_CTE}
SELECT account_id, window_start, arrival.total_amount AS arrival_total,
       event.total_amount AS event_total,
       CASE WHEN arrival_total > 10000 AND event_total > 10000 THEN 'both'
            WHEN arrival_total > 10000 THEN 'arrival_only' ELSE 'event_only' END AS status
FROM {minute_totals_sql("good", "arrived_at")} AS arrival
FULL JOIN {minute_totals_sql("good", "event_time")} AS event USING (account_id, window_start)
WHERE window_start IS NOT NULL AND (arrival_total > 10000 OR event_total > 10000)
"""
