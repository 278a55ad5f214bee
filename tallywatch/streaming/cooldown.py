"""Limit notifications to one per account per cooldown period.

Whether an alert notifies depends on the previous notification, so a naive solution scans an
account's alerts sequentially in one task. Instead, each alert points to the first alert at least
one cooldown later, and the notifying alerts are those reachable from a session start. Pointer
jumping resolves a chain of n notifications in log n distributed iterations; a micro-batch shorter
than the cooldown needs at most one. All intermediate DataFrames grow with the batch, so none is
broadcast.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from tallywatch import schemas
from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.times import floor_time
from tallywatch.operators.joins import lookup_join, disable_broadcast
from tallywatch.operators.running import MIN, aggregate_time_ranges
from tallywatch.session import materialize
from tallywatch.sources.tables import FolderTable
from tallywatch.streaming.carry import Step, start_with_carry

NOTIFICATION_LOG_SCHEMA = schemas.table(
    id=LongType(),
    account_id=StringType(),
    detected_at=TimestampType(),
    is_new=BooleanType(),
    suppressed_count=LongType(),
    suppressed_volume=schemas.ACCOUNT_VOLUME_TYPE,
)

_ALERT_TIME_KEYS = ["account_id", "detected_at"]


def start_cooldown(
    alerts: DataFrame,
    notification_log: FolderTable,
    checkpoint: str,
    wait: timedelta = timedelta(minutes=10),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that writes a notification log from a stream of alerts in detection order.

    A notification is logged immediately with ``is_new`` set. Alerts it suppresses in later
    micro-batches add further rows with its ID. Suppressed alerts do not extend the cooldown.
    """
    entries = alerts.select(
        "id", *_ALERT_TIME_KEYS, "total_amount", F.lit(True).alias("is_new")
    )
    step_fn = partial(_apply_cooldown, wait=wait)
    return start_with_carry(entries, step_fn, notification_log, checkpoint, every)


def summarize_notifications(log_df: DataFrame) -> DataFrame:
    """Aggregate the log to one row per notification, with its suppressed count and volume."""
    return log_df.groupBy("id", *_ALERT_TIME_KEYS).agg(
        F.sum("suppressed_count").alias("suppressed_count"),
        F.sum("suppressed_volume")
        .cast(schemas.ACCOUNT_VOLUME_TYPE)
        .alias("suppressed_volume"),
    )


def _apply_cooldown(entries: DataFrame, wait: timedelta) -> Step:
    """Apply the cooldown to one micro-batch.

    A notification with an active cooldown is kept in state as its account's earliest entry.
    """
    # A cooldown-sized bucket has at most one notification, whose cooldown extends into the next.
    bucket = floor_time("detected_at", wait)
    cooldown_buckets = _find_notification_times(
        entries.select(*_ALERT_TIME_KEYS), wait
    ).select(
        "account_id",
        F.col("detected_at").alias("notified_at"),
        F.explode(F.array(bucket, bucket + wait)).alias("block"),
    )
    elapsed = F.col("detected_at") - F.col("notified_at")
    first_alert = F.min(F.struct("is_new", "detected_at", "id", "total_amount"))
    suppressed_volume = sum_or_zero("total_amount") - F.coalesce(
        first_alert["total_amount"], F.lit(0)
    )
    bucketed_df = entries.withColumn("block", bucket)
    log_df = materialize(
        lookup_join(
            bucketed_df, disable_broadcast(cooldown_buckets), ["account_id", "block"]
        )
        .filter((elapsed >= timedelta(0)) & (elapsed < wait))
        .groupBy("account_id", "notified_at")
        .agg(
            first_alert.alias("first"),
            (F.count("*") - 1).alias("suppressed_count"),
            suppressed_volume.cast(schemas.ACCOUNT_VOLUME_TYPE).alias(
                "suppressed_volume"
            ),
        )
        .select("*", "first.*")
        .select(*NOTIFICATION_LOG_SCHEMA.names)
    )
    is_active = F.col("detected_at") + wait > entries.agg(F.max("detected_at")).scalar()
    return Step(
        emitted=log_df.filter(F.col("is_new") | (F.col("suppressed_count") > 0)),
        carried=log_df.filter(is_active).select(
            "id", *_ALERT_TIME_KEYS, F.lit(False).alias("is_new")
        ),
    )


def _find_notification_times(alert_times: DataFrame, wait: timedelta) -> DataFrame:
    # Look at most two cooldowns ahead: a later target follows a full gap and starts a new session.
    pointers = aggregate_time_ranges(
        alert_times.withColumn("next", F.col("detected_at")),
        alert_times,
        ["account_id"],
        "detected_at",
        start=wait,
        length=wait,
        folds={"next": MIN},
    )
    session_starts = disable_broadcast(_find_session_starts(alert_times, wait))
    chain_df = materialize(pointers.join(session_starts, _ALERT_TIME_KEYS, "left"))
    while not chain_df.filter(F.col("notifies") & F.col("next").isNotNull()).isEmpty():
        chain_df = materialize(_jump_pointers(chain_df))
    return chain_df.filter("notifies")


def _jump_pointers(chain_df: DataFrame) -> DataFrame:
    """Mark the targets of notifying rows and advance each pointer to its successor's successor.

    Unmarked rows with no incoming pointer are unreachable and are pruned, so the DataFrame shrinks
    with each iteration.
    """
    targets = (
        chain_df.filter(F.col("next").isNotNull())
        .groupBy("account_id", F.col("next").alias("detected_at"))
        .agg(F.lit(True).alias("pointed_at"), F.max("notifies").alias("reached"))
    )
    successors = chain_df.select(
        "account_id",
        F.col("detected_at").alias("next"),
        F.col("next").alias("after_next"),
    )
    return (
        chain_df.join(disable_broadcast(targets), _ALERT_TIME_KEYS, "left")
        .filter(F.col("notifies") | F.col("pointed_at"))
        .join(disable_broadcast(successors), ["account_id", "next"], "left")
        .select(
            *_ALERT_TIME_KEYS,
            F.col("after_next").alias("next"),
            F.coalesce("notifies", "reached").alias("notifies"),
        )
    )


def _find_session_starts(alert_times: DataFrame, wait: timedelta) -> DataFrame:
    """Return the alert times that follow a gap of at least ``wait``. These always notify."""
    buckets = alert_times.groupBy(
        "account_id", floor_time("detected_at", wait).alias("block")
    ).agg(F.min("detected_at").alias("first"), F.max("detected_at").alias("last"))
    prev_alert_time = F.lag("last").over(
        Window.partitionBy("account_id").orderBy("block")
    )
    return (
        buckets.withColumn(
            "notifies",
            F.coalesce(F.col("first") >= prev_alert_time + wait, F.lit(True)),
        )
        .filter("notifies")
        .select("account_id", F.col("first").alias("detected_at"), "notifies")
    )
