"""Queries for the detection rule's potential false negatives and false positives in the lake."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import baselines, blind_spots, currency
from tallywatch.plans.common_sql import LAKE_MINUTES_CTE, rounded
from tallywatch.sources.exports import read_export


def rolling_minute_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rolling 60-second totals above the threshold that one-minute tumbling windows miss."""
    return blind_spots.find_rolling_window_misses(
        read_export(spark, data_dir, "lake_transactions")
    )


ROLLING_MISSES_SQL = f"""
WITH {LAKE_MINUTES_CTE},
spans AS (
    SELECT DISTINCT account_id, event_time, window_start,
           {rounded("sum(amount) OVER span")} AS rolling_total, count(*) OVER span AS rolling_count
    FROM payments
    WINDOW span AS (PARTITION BY account_id ORDER BY event_time
                    RANGE INTERVAL 59999999 MICROSECOND PRECEDING))
SELECT * EXCLUDE (window_start) FROM spans
WHERE rolling_total > 10000 AND NOT EXISTS (
    SELECT 1 FROM minutes
    WHERE minutes.account_id = spans.account_id AND total_amount > 10000
      AND spans.window_start IN (minutes.window_start, minutes.window_end))
"""


def refund_masked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows that exceed the threshold before refunds but not after."""
    return blind_spots.find_refund_masked_windows(
        read_export(spark, data_dir, "lake_transactions")
    )


REFUND_MASKED_SQL = f"""
WITH {LAKE_MINUTES_CTE}
SELECT account_id, window_start,
       {rounded("sum(greatest(amount, 0))")} AS gross_total,
       {rounded("sum(least(amount, 0))")} AS refund_total,
       {rounded("sum(amount)")} AS net_total,
       (count(*) FILTER (amount < 0))::INT AS refund_count, count(*)::INT AS transaction_count
FROM payments GROUP BY ALL HAVING gross_total > 10000 AND net_total <= 10000
"""


def near_threshold_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with three or more windows at or just below the threshold in one day."""
    return blind_spots.find_near_threshold_accounts(
        read_export(spark, data_dir, "lake_transactions")
    )


NEAR_THRESHOLD_SQL = f"""
WITH {LAKE_MINUTES_CTE}
SELECT account_id, window_start::DATE AS event_date, count(*) FILTER (near) AS near_windows,
       sum(total_amount) FILTER (near) AS near_volume,
       min(window_start) FILTER (near) AS first_window,
       max(window_start) FILTER (near) AS last_window,
       count(*) FILTER (total_amount > 10000) AS alert_count
FROM (SELECT *, total_amount BETWEEN 9000 AND 10000 AS near FROM minutes)
GROUP BY ALL HAVING near_windows >= 3
"""


def duplicate_driven_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts with duplicate transactions and check if they still fire after deduplication."""
    return blind_spots.find_alerts_with_duplicates(
        read_export(spark, data_dir, "lake_transactions")
    )


DUPLICATE_DRIVEN_SQL = f"""
WITH {LAKE_MINUTES_CTE},
copies AS (
    SELECT *, transaction_id IS NOT NULL AND row_number() OVER (
        PARTITION BY account_id, window_start, transaction_id ORDER BY amount DESC) > 1 AS surplus
    FROM payments)
SELECT account_id, window_start, {rounded("sum(amount)")} AS total_amount,
       {rounded("sum(amount) FILTER (NOT surplus)")} AS deduplicated_total,
       count(*) FILTER (surplus) AS surplus_rows, deduplicated_total > 10000 AS still_alerts
FROM copies GROUP BY account_id, window_start HAVING total_amount > 10000 AND surplus_rows > 0
"""


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose transactions are split across variants of the same normalized ID."""
    return blind_spots.find_lookalike_accounts(
        read_export(spark, data_dir, "lake_transactions")
    )


LOOKALIKE_ACCOUNTS_SQL = """
SELECT upper(trim(translate(account_id,
                            array_to_string([chr(c::INT) FOR c IN range(65281, 65375)], ''),
                            array_to_string([chr(c::INT) FOR c IN range(33, 127)], '')), ' '))
           AS plain_account_id,
       count(*) AS spellings, first(account_id ORDER BY uses DESC, account_id) AS usual_spelling,
       sum(uses)::BIGINT AS transaction_count, (sum(uses) - max(uses))::BIGINT AS stray_transactions
FROM (SELECT account_id, count(*) AS uses FROM lake_transactions GROUP BY ALL)
GROUP BY plain_account_id HAVING spellings > 1
"""


def currency_converted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts after converting amounts to MYR at the exchange rate as of event time."""
    return currency.detect_converted_alerts(
        read_export(spark, data_dir, "lake_transactions"),
        read_export(spark, data_dir, "fx_rates"),
    )


CONVERTED_ALERTS_SQL = f"""
WITH {LAKE_MINUTES_CTE},
quotes AS (
    SELECT upper(trim(currency, ' ')) AS code, valid_from, max(myr_per_unit) AS quote
    FROM fx_rates WHERE myr_per_unit > 0 GROUP BY ALL),
converted AS (
    SELECT account_id, window_start,
           floor(amount * if(upper(trim(currency, ' ')) = 'MYR', 1, quote) * 100 + 0.5) AS cents
    FROM payments ASOF LEFT JOIN quotes
      ON upper(trim(currency, ' ')) = code AND event_time >= valid_from)
SELECT account_id, window_start, sum(cents) / 100 AS total_myr, count(*)::INT AS transaction_count,
       (count(*) - count(cents))::INT AS unconverted_count
FROM converted GROUP BY ALL HAVING sum(cents) > 1000000
"""


def baseline_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find window totals above five times the account's mean over the preceding 72 hours."""
    return baselines.find_baseline_deviations(
        read_export(spark, data_dir, "lake_transactions")
    )


BASELINE_DEVIATIONS_SQL = f"""
WITH {LAKE_MINUTES_CTE}
SELECT account_id, window_start, total_amount, count(*) OVER baseline AS baseline_windows,
       avg(cents) OVER baseline / 100 AS baseline_mean
FROM (SELECT *, round(100 * total_amount)::HUGEINT AS cents FROM minutes)
WINDOW baseline AS (PARTITION BY account_id ORDER BY window_start
                    RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY baseline_windows >= 10 AND sum(cents) OVER baseline > 0
    AND cents * baseline_windows > 5 * sum(cents) OVER baseline
"""
