"""Sketch and sampling queries on the lake. The reference SQL gives exact values for comparison."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import estimates
from tallywatch.session import new_work_dir
from tallywatch.sources.exports import read_export
from tallywatch.sources.tables import FolderTable


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active accounts per hour, per day and overall from stored hourly sketches."""
    sketches = estimates.build_hourly_account_sketches(
        read_export(spark, data_dir, "lake_transactions")
    )
    table = FolderTable(spark, new_work_dir(spark, "account-sketches"), sketches.schema)
    table.append(sketches)
    return estimates.active_accounts(table.read())


EXACT_ACTIVE_ACCOUNTS_SQL = """
SELECT ['hour', 'day', 'all'][grouping(hour) + grouping(day) + 1] AS grain,
       coalesce(hour, day) AS period_start, count(*) AS row_count,
       count(DISTINCT account_id) AS active_accounts
FROM (SELECT account_id, date_trunc('hour', ingested_at) AS hour,
             date_trunc('day', ingested_at)::TIMESTAMP AS day
      FROM lake_transactions WHERE account_id IS NOT NULL)
GROUP BY ROLLUP (day, hour)
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per currency and merchant category."""
    return estimates.estimate_amount_quantiles(
        read_export(spark, data_dir, "lake_transactions")
    )


SORTED_AMOUNTS_SQL = """
SELECT currency, merchant_category, list(amount ORDER BY amount) AS amounts
FROM lake_transactions WHERE amount IS NOT NULL GROUP BY ALL
"""


def approx_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds that would flag 5%, 1%, 0.5% and 0.1% of account windows."""
    return estimates.calibrate_thresholds(
        read_export(spark, data_dir, "lake_transactions")
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with more than 0.2% of all transactions."""
    return estimates.find_heavy_hitters(
        read_export(spark, data_dir, "lake_transactions")
    )


def sample_windows_for_review(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of 20 windows per date and band to audit the rule."""
    return estimates.sample_windows_for_audit(
        read_export(spark, data_dir, "lake_transactions"), seed
    )
