"""Alert table reports. Exports are static, so the latest detection time is used as "now"."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.functions.times import HOUR
from tallywatch.operators import alert_history, dashboard, service_levels
from tallywatch.operators.bounds import latest
from tallywatch.sources.exports import read_export

_CURRENT_ACCOUNTS_CTE = """
accounts AS (
    SELECT account_id, count(*) AS alert_count,
           sum(total_amount)::DECIMAL(22, 2) AS at_risk_volume,
           sum(transaction_count)::BIGINT AS total_transactions, max(detected_at) AS last_detected
    FROM stored_alerts
    WHERE detected_at >= (SELECT date_trunc('hour', max(detected_at)) FROM stored_alerts)
    GROUP BY ALL)"""


def at_risk_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each account's at-risk volume for the current hour, in descending order."""
    return dashboard.at_risk_by_account(*_read_alerts_as_of(spark, data_dir, as_of))


AT_RISK_BY_ACCOUNT_SQL = f"""
WITH {_CURRENT_ACCOUNTS_CTE}
SELECT *, rank() OVER (ORDER BY at_risk_volume DESC) AS volume_rank
FROM accounts ORDER BY volume_rank
"""


def dashboard_totals(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the current hour's at-risk volume, alert count and flagged account count."""
    return dashboard.headline_totals(*_read_alerts_as_of(spark, data_dir, as_of))


HEADLINE_TOTALS_SQL = f"""
WITH {_CURRENT_ACCOUNTS_CTE}
SELECT coalesce(sum(at_risk_volume), 0)::DECIMAL(32, 2) AS total_at_risk,
       coalesce(sum(alert_count), 0)::BIGINT AS total_alerts, count(*) AS accounts_flagged
FROM accounts
"""


def dashboard_report(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Format the current hour's dashboard rows for display."""
    return dashboard.report_lines(*_read_alerts_as_of(spark, data_dir, as_of))


REPORT_LINES_SQL = f"""
WITH {_CURRENT_ACCOUNTS_CTE}
SELECT account_id, strftime(last_detected, '%Y-%m-%d %H:00 UTC') AS hour_label, alert_count,
       total_transactions, format('MYR {{:,.2f}}', at_risk_volume) AS at_risk_text,
       format('MYR {{:,.2f}}', sum(at_risk_volume) OVER ()) AS total_at_risk_text,
       strftime(last_detected, '%Y-%m-%d %H:%M:%S') AS last_seen
FROM accounts
"""


def current_hour_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the dashboard's alerts at ``as_of`` (default: the hour before the latest alert)."""
    alerts = read_export(spark, data_dir, "stored_alerts")
    as_of = as_of or dashboard.hour_start(latest(alerts, "detected_at")) - HOUR
    return dashboard.current_hour(alerts, as_of)


CURRENT_HOUR_ALERTS_SQL = """
SELECT * FROM stored_alerts
WHERE detected_at >= (SELECT date_trunc('hour', max(detected_at) - INTERVAL 1 HOUR)
                      FROM stored_alerts)
"""


def alerts_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored alerts per account."""
    return dashboard.alert_counts(read_export(spark, data_dir, "stored_alerts"))


ALERT_COUNTS_SQL = (
    "SELECT account_id, count(*) AS alert_count FROM stored_alerts GROUP BY ALL"
)


def hourly_dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly dashboard totals with the hour-over-hour change and rolling 24-hour volume."""
    return dashboard.hourly_history(read_export(spark, data_dir, "stored_alerts"))


HOURLY_HISTORY_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(detected_at)), max(detected_at),
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM stored_alerts),
hours AS (
    SELECT hour_start, coalesce(sum(total_amount), 0)::DECIMAL(32, 2) AS total_at_risk,
           count(id) AS total_alerts, count(DISTINCT account_id) AS accounts_flagged
    FROM calendar LEFT JOIN stored_alerts ON date_trunc('hour', detected_at) = hour_start
    GROUP BY ALL)
SELECT *,
       (total_at_risk - lag(total_at_risk) OVER (ORDER BY hour_start))::DECIMAL(32, 2)
           AS volume_change,
       (sum(total_at_risk) OVER (ORDER BY hour_start ROWS 23 PRECEDING))::DECIMAL(32, 2)
           AS at_risk_24h
FROM hours
"""


def top_accounts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by at-risk volume for each hour."""
    return dashboard.top_accounts(read_export(spark, data_dir, "stored_alerts"))


TOP_ACCOUNTS_SQL = """
WITH hours AS (
    SELECT date_trunc('hour', detected_at) AS hour_start, account_id,
           sum(total_amount)::DECIMAL(22, 2) AS at_risk_volume, count(*) AS alert_count
    FROM stored_alerts GROUP BY ALL)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY at_risk_volume DESC, account_id))::INT
           AS place,
       account_id, at_risk_volume, alert_count,
       at_risk_volume::DOUBLE / nullif(sum(at_risk_volume) OVER (PARTITION BY hour_start), 0)
           AS volume_share
FROM hours QUALIFY place <= 10
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's alerts in consecutive minutes into episodes for review."""
    return alert_history.group_into_episodes(
        read_export(spark, data_dir, "stored_alerts")
    )


EPISODES_SQL = """
WITH alerts AS (
    SELECT * FROM stored_alerts
    QUALIFY id = min(id) OVER (PARTITION BY account_id, window_start)),
opened AS (
    SELECT *, CASE WHEN window_start <= lag(window_start) OVER account + INTERVAL 1 MINUTE
                   THEN NULL ELSE window_start END AS opens_at
    FROM alerts WINDOW account AS (PARTITION BY account_id ORDER BY window_start)),
placed AS (
    SELECT *, max(opens_at) OVER (PARTITION BY account_id ORDER BY window_start) AS episode_start
    FROM opened)
SELECT account_id, episode_start, max(window_end) AS episode_end, count(*) AS alert_count,
       sum(total_amount)::DECIMAL(22, 2) AS at_risk_volume, max(total_amount) AS peak_total,
       sum(transaction_count)::BIGINT AS total_transactions
FROM placed GROUP BY ALL
"""


def repeat_offenders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged accounts per day, split into first-time, recent and returning accounts."""
    return alert_history.summarize_repeat_offenders(
        read_export(spark, data_dir, "stored_alerts")
    )


REPEAT_OFFENDERS_SQL = """
WITH flagged AS (
    SELECT alert_date,
           alert_date - lag(alert_date) OVER (PARTITION BY account_id ORDER BY alert_date) AS days
    FROM (SELECT DISTINCT account_id, detected_at::DATE AS alert_date FROM stored_alerts))
SELECT alert_date, count(*) AS accounts_flagged, count(*) FILTER (days IS NULL) AS first_time,
       count(*) FILTER (days <= 7) AS recent, count(*) FILTER (days > 7) AS returned
FROM flagged GROUP BY ALL
"""


def detection_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency from window end to detection for each day."""
    return service_levels.summarize_detection_delays(
        read_export(spark, data_dir, "stored_alerts")
    )


DETECTION_DELAYS_SQL = """
SELECT detected_at::DATE AS alert_date, count(*) AS alert_count, avg(delay) AS mean_delay,
       max(delay) AS max_delay, count(*) FILTER (delay > 60) AS slow_alerts,
       count(*) FILTER (date_trunc('hour', detected_at) <> date_trunc('hour', window_end))
           AS shifted_alerts
FROM (SELECT *, epoch(detected_at - window_end) AS delay FROM stored_alerts)
GROUP BY ALL
"""


def alert_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alert counts by review status and the at-risk volume of open alerts."""
    return service_levels.summarize_review_backlog(
        read_export(spark, data_dir, "stored_alerts"),
        read_export(spark, data_dir, "alert_reviews"),
    )


REVIEW_BACKLOG_SQL = """
WITH judged AS (
    SELECT detected_at, total_amount, epoch(min(reviewed_at) - detected_at) / 3600 AS hours,
           last(verdict ORDER BY reviewed_at, review_id)
               FILTER (verdict IN ('confirmed', 'cleared')) AS decision
    FROM stored_alerts LEFT JOIN alert_reviews ON alert_id = id
    GROUP BY id, detected_at, total_amount)
SELECT detected_at::DATE AS alert_date,
       count(*) FILTER (decision = 'confirmed') AS confirmed_alerts,
       count(*) FILTER (decision = 'cleared') AS cleared_alerts,
       count(*) - count(decision) AS open_alerts, count(*) - count(hours) AS unseen_alerts,
       coalesce(sum(total_amount) FILTER (decision IS NULL), 0)::DECIMAL(32, 2) AS open_volume,
       avg(hours) AS mean_hours_to_review
FROM judged GROUP BY ALL
"""


def _read_alerts_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | None
) -> tuple[DataFrame, datetime | None]:
    alerts = read_export(spark, data_dir, "stored_alerts")
    return alerts, as_of or latest(alerts, "detected_at")
