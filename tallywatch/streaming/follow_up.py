"""Aggregate an account's spending in the period immediately after an alert."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tallywatch import schemas
from tallywatch.functions.money import round_money
from tallywatch.functions.times import MICROSECOND, floor_time, to_micros
from tallywatch.operators.joins import lookup_join, disable_broadcast
from tallywatch.operators.running import MAX, SUM, aggregate_time_ranges
from tallywatch.sources.tables import FolderTable
from tallywatch.streaming.journal import Journal
from tallywatch.streaming.sinks import MicroBatch, for_each_batch

FOLLOW_UP_SCHEMA = schemas.table(
    id=LongType(),
    account_id=StringType(),
    detected_at=TimestampType(),
    later_count=LongType(),
    later_amount=DoubleType(),
    last_event_time=TimestampType(),
)


def start_follow_up(
    alerts: DataFrame,
    transactions: DataFrame,
    output: FolderTable,
    checkpoint: str,
    period: timedelta = timedelta(minutes=10),
    every: timedelta | None = None,
) -> StreamingQuery:
    """For each alert, aggregate its account's transactions in the ``period`` after detection.

    Each stream must be ordered by its own timestamp, and either may run ahead of the other. An
    alert is emitted once transaction event time passes the end of its period, and only if it has
    matching transactions. A transaction with a null account only advances event time. Each row is
    written once to a journal, so a stalled stream adds no overhead for the other.
    """
    events = alerts.select(
        "id", "account_id", F.col("detected_at").alias("time")
    ).unionByName(
        transactions.filter(F.col("event_time").isNotNull()).select(
            "account_id",
            F.col("event_time").alias("time"),
            F.coalesce("amount", F.lit(0.0)).alias("amount"),
        ),
        allowMissingColumns=True,
    )
    alert_journal, payment_journal = (
        Journal(events.sparkSession, f"{checkpoint}/{name}", events.schema, "time")
        for name in ("raised", "paid")
    )
    is_alert = F.col("id").isNotNull()
    period_micros = to_micros(period)

    def process_batch(batch: MicroBatch) -> None:
        alert_journal.add(batch.rows.filter(is_alert), batch)
        payment_journal.add(batch.rows.filter(~is_alert), batch)
        prev_cutoff, cutoff = (
            payment_journal.clock(batch_no) - period_micros
            for batch_no in (batch.number - 1, batch.number)
        )
        late_alerts = batch.rows.filter(
            is_alert & (F.unix_micros("time") < prev_cutoff)
        )
        ready_alerts = alert_journal.between(prev_cutoff, cutoff - 1).unionByName(
            late_alerts
        )
        min_time, max_time = ready_alerts.agg(
            F.unix_micros(F.min("time")), F.unix_micros(F.max("time"))
        ).first()
        if min_time is not None:
            output.append(
                _aggregate_follow_ups(
                    ready_alerts,
                    payment_journal.between(min_time, max_time + period_micros),
                    period,
                ),
                batch.commit,
            )

    return for_each_batch(events, process_batch, checkpoint, every)


def _aggregate_follow_ups(
    alerts: DataFrame, payments: DataFrame, period: timedelta
) -> DataFrame:
    time_col = F.col("time")
    follow_up_totals = aggregate_time_ranges(
        _filter_candidate_payments(payments, alerts, period).withColumns(
            {
                "later_count": F.lit(1),
                "later_amount": F.col("amount"),
                "last_event_time": time_col,
            }
        ),
        alerts,
        ["account_id"],
        "time",
        start=MICROSECOND,
        length=period,
        folds={"later_count": SUM, "later_amount": SUM, "last_event_time": MAX},
    ).filter(F.col("later_count") > 0)
    return lookup_join(
        alerts, disable_broadcast(follow_up_totals), ["account_id", "time"]
    ).select(
        "id",
        "account_id",
        time_col.alias("detected_at"),
        "later_count",
        round_money("later_amount").alias("later_amount"),
        "last_event_time",
    )


def _filter_candidate_payments(
    payments: DataFrame, alerts: DataFrame, period: timedelta
) -> DataFrame:
    """Keep payments in the same or next ``period``-sized bucket as an alert on their account."""
    bucket = floor_time("time", period)
    alert_buckets = alerts.select(
        "account_id", F.explode(F.array(bucket, bucket + period)).alias("block")
    )
    distinct_buckets = disable_broadcast(alert_buckets.distinct())
    bucketed_df = payments.withColumn("block", bucket)
    return lookup_join(
        bucketed_df, distinct_buckets, ["account_id", "block"], "left_semi"
    )
