"""Delete transactions from the lake once their retention period has passed."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from tallywatch import schemas
from tallywatch.functions.times import MICROSECOND
from tallywatch.operators.dashboard import hour_start
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.session import interim_scope, materialize
from tallywatch.sources.lake import Lake, hour_folder, ingest_hour
from tallywatch.sources.literals import empty_df

RETENTION = timedelta(hours=72)

EXPIRY_SCHEMA = schemas.table(
    ingest_hour=StringType(),
    rows_deleted=LongType(),
    rows_held=LongType(),
    cutoff=TimestampType(),
)


def retention_cutoff(
    as_of: datetime | None, retention: timedelta = RETENTION
) -> datetime:
    """Return the expiry cutoff: ``as_of`` truncated to the hour, minus ``retention``."""
    return hour_start(as_of) - retention


def expire(
    lake: Lake, alerts: DataFrame, cutoff: datetime, rule: Rule = STANDARD_RULE
) -> None:
    """Delete rows ingested before ``cutoff``, except those that fall in an alert's window.

    Only hourly partitions with rows to delete are rewritten, and partitions after the cutoff are
    not scanned. As with any rewrite, the old files move to ``lake.replaced_path``; deleting that
    directory, manually or through a storage lifecycle policy, removes the last copy. An interrupted
    run is safe to retry.
    """
    lake.create()
    run_id = f"expiry-{uuid.uuid4().hex}"
    with interim_scope(lake.spark):
        alert_windows_df = materialize(
            alerts.select("account_id", "window_start").distinct()
        )
        candidates_df = lake.read().filter(
            ingest_hour() <= f"{hour_start(cutoff - MICROSECOND):%Y/%m/%d/%H}"
        )
        flagged_df = candidates_df.withColumn(
            "window_start", rule.window_start(F.col("event_time"))
        ).join(
            alert_windows_df.withColumn("alerted", F.lit(True)),
            ["account_id", "window_start"],
            "left",
        )
        is_expired = F.col("ingested_at") < F.lit(cutoff)
        in_alert_window = F.col("alerted").isNotNull()
        flagged_df.groupBy(ingest_hour()).agg(
            F.count_if(is_expired & ~in_alert_window).alias("rows_deleted"),
            F.count_if(is_expired & in_alert_window).alias("rows_held"),
            F.lit(cutoff).alias("cutoff"),
        ).write.parquet(f"{_expiry_records_path(lake)}/{run_id}")

        affected_df = lake.spark.read.parquet(
            f"{_expiry_records_path(lake)}/{run_id}"
        ).filter("rows_deleted > 0")
        affected_hours = [
            hour for (hour,) in affected_df.select("ingest_hour").collect()
        ]
        retained_df = flagged_df.filter(
            ingest_hour().isin(affected_hours) & (in_alert_window | ~is_expired)
        )
        rewritten_df = lake.sized(retained_df.select(*lake.schema.names))
        lake.replace_partitions(
            rewritten_df, run_id, also=map(hour_folder, affected_hours)
        )


def read_expiry_records(lake: Lake) -> DataFrame:
    """Return the deleted and held row counts for each completed run and each hour before its cutoff."""
    run_ids = [
        entry.name
        for entry in lake.files.entries(_expiry_records_path(lake))
        if lake.holds(entry.name)
    ]
    if not run_ids:
        return empty_df(lake.spark, EXPIRY_SCHEMA)
    return lake.spark.read.schema(EXPIRY_SCHEMA).parquet(
        *(f"{_expiry_records_path(lake)}/{run_id}" for run_id in run_ids)
    )


def _expiry_records_path(lake: Lake) -> str:
    return f"{lake.path}/_expiries"
