"""Queries for account-level profiling and ring detection."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import investigation, lockstep
from tallywatch.operators.clipping import compute_clipped_baselines
from tallywatch.operators.labels import get_confirmed_accounts
from tallywatch.plans.common_sql import rounded
from tallywatch.sources.exports import read_export

_LINKS_CTE = """
plays AS (
    SELECT DISTINCT account_id, date_trunc('minute', event_time) AS minute, amount
    FROM lake_transactions WHERE amount >= 1000),
links AS (
    SELECT one.account_id, other.account_id AS other_id
    FROM plays AS one JOIN plays AS other USING (minute, amount)
    WHERE one.account_id <> other.account_id
    GROUP BY ALL HAVING count(DISTINCT minute) >= 2)"""


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account summarizing its spending and alert history."""
    return investigation.build_account_profiles(
        read_export(spark, data_dir, "lake_transactions"),
        read_export(spark, data_dir, "stored_alerts"),
    )


ACCOUNT_PROFILES_SQL = f"""
WITH spending AS (
    SELECT account_id, count(*) AS row_count, sum(amount) AS total, max(amount) AS largest_amount,
           count(DISTINCT event_time::DATE) AS days, max(event_time) AS last_event_time,
           first(merchant_category ORDER BY uses DESC, merchant_category) AS top_category
    FROM (SELECT *,
                 count(merchant_category) OVER (PARTITION BY account_id, merchant_category) AS uses
          FROM lake_transactions WHERE account_id IS NOT NULL)
    GROUP BY ALL),
alerted AS (
    SELECT account_id, count(*) AS alerts, max(detected_at) AS last_detected
    FROM stored_alerts GROUP BY ALL)
SELECT account_id, coalesce(row_count, 0) AS transaction_count,
       {rounded("coalesce(total, 0)")} AS amount_sum, largest_amount,
       coalesce(days, 0) AS active_days, last_event_time, top_category,
       coalesce(alerts, 0) AS alert_count, last_detected
FROM spending FULL JOIN alerted USING (account_id)
"""


def clipped_spending_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's baseline payment amount after removing outliers by sigma clipping."""
    return compute_clipped_baselines(read_export(spark, data_dir, "lake_transactions"))


CLIPPED_BASELINES_SQL = """
WITH RECURSIVE passes AS (
    SELECT account_id, count(*) AS all_count, 0 AS pass, list(amount) AS kept
    FROM lake_transactions WHERE account_id IS NOT NULL AND amount > 0 GROUP BY account_id
    UNION ALL
    SELECT account_id, all_count, pass + 1, narrowed
    FROM (SELECT *, [x FOR x IN kept IF reach = 0 OR abs(x - mean) <= reach] AS narrowed
          FROM (SELECT *, list_avg(kept) AS mean, 2.5 * (1 + 1e-9) * list_stddev_pop(kept) AS reach
                FROM passes))
    WHERE pass < 10 AND len(narrowed) < len(kept))
SELECT account_id, len(kept) AS kept_count, all_count - len(kept) AS removed_count, pass AS rounds,
       list_avg(kept) AS baseline_mean, list_avg(kept) + 2.5 * list_stddev_pop(kept) AS upper_limit
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY account_id)
"""


def lockstep_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that repeatedly pay equal amounts in the same minute."""
    return lockstep.find_rings(
        lockstep.build_link_graph(read_export(spark, data_dir, "lake_transactions"))
    )


RINGS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reach AS (
    SELECT account_id, account_id AS reached FROM links
    UNION
    SELECT reach.account_id, other_id FROM reach JOIN links ON links.account_id = reached)
SELECT account_id, min(reached) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.account_id = reach.account_id) AS link_count
FROM reach GROUP BY account_id
"""


def ring_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from accounts with confirmed alerts to those paying in lockstep with them."""
    graph = lockstep.build_link_graph(read_export(spark, data_dir, "lake_transactions"))
    confirmed = get_confirmed_accounts(
        read_export(spark, data_dir, "stored_alerts"),
        read_export(spark, data_dir, "alert_reviews"),
    )
    return lockstep.propagate_risk(graph, confirmed)


PROPAGATED_RISK_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
accounts AS (
    SELECT DISTINCT account_id, account_id IN (
        SELECT account_id FROM stored_alerts JOIN alert_reviews ON alert_id = id
        WHERE verdict = 'confirmed') AS is_confirmed
    FROM links),
steps AS (
    SELECT account_id, is_confirmed, 0 AS step, is_confirmed::DOUBLE AS risk FROM accounts
    UNION ALL
    SELECT accounts.account_id, accounts.is_confirmed, step + 1,
           (accounts.is_confirmed::DOUBLE + avg(risk)) / 2
    FROM accounts JOIN links USING (account_id) JOIN steps ON steps.account_id = other_id
    WHERE step < 10 GROUP BY accounts.account_id, accounts.is_confirmed, step)
SELECT account_id, is_confirmed, risk FROM steps WHERE step = 10
"""
