"""Lake maintenance, reporting and data quality checks."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch import schemas
from tallywatch.functions.times import HOUR, floor_time
from tallywatch.jobs.lake_upkeep import rewrite_by_event_date
from tallywatch.jobs.retention import RETENTION, expire, retention_cutoff
from tallywatch.operators import lake_health, reconciliation
from tallywatch.operators.bounds import latest
from tallywatch.operators.messages import decode_records, get_valid_transactions
from tallywatch.plans.common_sql import RECORDS_CTE
from tallywatch.session import new_work_dir
from tallywatch.sources.exports import read_export
from tallywatch.sources.lake import Lake, ingest_hour
from tallywatch.sources.tables import FolderTable


def dedupe_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated table with the latest version of each transaction."""
    deduped = lake_health.get_latest_transactions(
        read_export(spark, data_dir, "lake_transactions")
    )
    table = FolderTable(
        spark, new_work_dir(spark, "clean-transactions"), deduped.schema, resize=False
    )
    table.append(deduped)
    return table.read()


LATEST_TRANSACTIONS_SQL = """
SELECT *, if(transaction_id IS NULL, 1, count(*) OVER (PARTITION BY transaction_id)) AS copies
FROM lake_transactions
QUALIFY transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at DESC, event_time DESC NULLS LAST, amount DESC NULLS LAST,
             account_id DESC NULLS LAST, currency DESC NULLS LAST,
             merchant_category DESC NULLS LAST) = 1
"""


def reused_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs shared by distinct transactions, where deduplication would lose data."""
    return lake_health.find_conflicting_ids(
        read_export(spark, data_dir, "lake_transactions")
    )


CONFLICTING_IDS_SQL = """
SELECT transaction_id, count(*) AS copies, min(amount) AS least_amount,
       max(amount) AS greatest_amount, count(DISTINCT account_id) > 1 AS several_accounts,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM lake_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING several_accounts OR count(DISTINCT amount) > 1
"""


def repartition_lake_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the lake by event date and report each date's volume and ingestion sources."""
    transactions = read_export(spark, data_dir, "lake_transactions")
    return (
        rewrite_by_event_date(transactions, new_work_dir(spark, "by-event-date"))
        .groupBy("event_date")
        .agg(
            *lake_health.volume_aggregates(),
            F.count_if(F.to_date("ingested_at") != F.col("event_date")).alias(
                "moved_rows"
            ),
            F.count_distinct(floor_time("ingested_at", HOUR)).alias("source_hours"),
        )
    )


EVENT_DATES_SQL = """
SELECT event_time::DATE AS event_date, count(*) AS row_count,
       coalesce(sum(amount), 0) AS amount_sum,
       count(*) FILTER (ingested_at::DATE <> event_time::DATE) AS moved_rows,
       count(DISTINCT date_trunc('hour', ingested_at)) AS source_hours
FROM lake_transactions GROUP BY ALL
"""


def lake_hour_range_report(
    spark: SparkSession, data_dir: str, hours: int = 48
) -> DataFrame:
    """Report volume by hour and currency for the lake's last ``hours``, with partition pruning."""
    transactions = read_export(spark, data_dir, "lake_transactions")
    lake = Lake(spark, new_work_dir(spark, "lake"))
    lake.append(transactions)
    end_time = latest(transactions, "ingested_at") or datetime.now(UTC)
    return (
        lake.read_hours(end_time - (hours - 1) * HOUR, end_time)
        .groupBy(ingest_hour(), "currency")
        .agg(
            *lake_health.volume_aggregates(),
            F.count_distinct("account_id").alias("accounts"),
        )
    )


RECENT_HOURS_SQL = """
SELECT strftime(ingested_at, '%Y/%m/%d/%H') AS ingest_hour, currency, count(*) AS row_count,
       coalesce(sum(amount), 0) AS amount_sum, count(DISTINCT account_id) AS accounts
FROM lake_transactions
WHERE ingested_at >= (SELECT date_trunc('hour', max(ingested_at)) - INTERVAL 47 HOUR
                      FROM lake_transactions)
GROUP BY ALL
"""


def expire_lake_history(
    spark: SparkSession, data_dir: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Return a copy of the lake with expired rows removed, retaining alert evidence.

    Expiration runs twice to exercise idempotency.
    """
    transactions = read_export(spark, data_dir, "lake_transactions")
    cutoff = retention_cutoff(latest(transactions, "ingested_at"), retention)
    lake = Lake(spark, new_work_dir(spark, "lake"))
    lake.append(transactions)
    for _ in range(2):
        expire(lake, read_export(spark, data_dir, "stored_alerts"), cutoff)
    # This run created the lake copy, so its replaced files are safe to delete.
    lake.files.delete(lake.replaced_path)
    is_held = (F.col("ingested_at") < F.lit(cutoff)).alias("is_held")
    return lake.read().select(*schemas.LAKE_TRANSACTION.names, is_held)


RETAINED_ROWS_SQL = """
WITH paid AS (
    SELECT *, ingested_at < date_trunc('hour', max(ingested_at) OVER ()) - INTERVAL 72 HOUR
              AS is_held
    FROM lake_transactions)
SELECT * FROM paid
WHERE NOT is_held OR EXISTS (
    SELECT * FROM stored_alerts
    WHERE account_id = paid.account_id AND window_start = date_trunc('minute', paid.event_time))
"""


def lake_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues that would break or skew detection, per ingestion date."""
    return lake_health.profile_data_quality(
        read_export(spark, data_dir, "lake_transactions")
    )


QUALITY_PROFILE_SQL = """
SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count,
       count(*) - count(transaction_id) AS null_ids,
       count(*) - count(account_id) AS null_accounts,
       count(*) - count(amount) AS null_amounts,
       count(*) - count(event_time) AS null_times,
       count(*) FILTER (length(account_id) > 20) AS long_accounts,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) FILTER (currency IS DISTINCT FROM 'MYR') AS other_currency,
       count(transaction_id) FILTER (sighting > 1) AS repeated_ids
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS sighting
      FROM lake_transactions)
GROUP BY ALL
"""


def ingestion_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from event time to ingestion for each hour."""
    return lake_health.compute_ingestion_lag(
        read_export(spark, data_dir, "lake_transactions")
    )


INGESTION_LAG_SQL = """
WITH lags AS (
    SELECT date_trunc('hour', ingested_at) AS hour_start,
           (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS lag
    FROM lake_transactions WHERE event_time IS NOT NULL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY lag) AS place,
           count(*) OVER (PARTITION BY hour_start) AS row_count
    FROM lags)
SELECT hour_start, row_count,
       min(lag) FILTER (100 * place >= 50 * row_count) AS median_lag,
       min(lag) FILTER (100 * place >= 95 * row_count) AS p95_lag,
       max(lag) AS max_lag,
       count(*) FILTER (lag > 300) AS late_rows, count(*) FILTER (lag < 0) AS early_rows
FROM placed GROUP BY ALL
"""


def reconcile_topic_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published transactions that are missing from the lake or have mismatched row counts."""
    published = get_valid_transactions(
        decode_records(read_export(spark, data_dir, "topic_records"))
    )
    lake_rows = read_export(spark, data_dir, "lake_transactions")
    return reconciliation.topic_against_lake(published, lake_rows)


TOPIC_LAKE_RECONCILIATION_SQL = f"""
WITH {RECORDS_CTE},
sent AS (
    SELECT transaction_id, count(*) AS topic_copies, min(arrived_at) AS first_arrived_at
    FROM good
    WHERE transaction_id IS NOT NULL
      AND arrived_at <= (SELECT max(ingested_at) FROM lake_transactions)
    GROUP BY ALL)
SELECT transaction_id, topic_copies, count(ingested_at) AS lake_copies, first_arrived_at,
       CASE WHEN lake_copies = 0 THEN 'missing'
            WHEN lake_copies < topic_copies THEN 'fewer' ELSE 'more' END AS status
FROM sent LEFT JOIN lake_transactions USING (transaction_id)
GROUP BY transaction_id, topic_copies, first_arrived_at
HAVING lake_copies <> topic_copies
"""
