"""Publish payments, or replay historical transactions from the lake, to a topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.operators.messages import (
    encode_records,
    restore_message_fields,
    payments_to_transactions,
)
from tallywatch.sources.topics import Topic
from tallywatch.streaming.sinks import for_each_batch


def build_payment_records(requests: DataFrame) -> DataFrame:
    """Convert payment requests to transactions and encode them as records keyed by account.

    In a folder-backed topic, a record's offset is ``request_id`` and its arrival time is ``created_at``.
    """
    return encode_records(
        payments_to_transactions(requests, "created_at"), "request_id", "created_at"
    )


def publish_payments(
    requests: DataFrame, topic: Topic, commit: str | None = None
) -> None:
    """Publish each payment request to the topic as a transaction record."""
    topic.append(build_payment_records(requests), commit)


def start_publisher(
    requests: DataFrame, topic: Topic, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a streaming query that runs ``publish_payments`` on each micro-batch of requests.

    Writes to a folder-backed topic are idempotent: a batch retried after a failure produces no
    duplicate messages and does not change any published id.
    """
    return for_each_batch(
        requests,
        lambda batch: publish_payments(batch.rows, topic, batch.commit),
        checkpoint,
        every,
    )


def republish_lake(lake_df: DataFrame, topic: Topic, commit: str | None = None) -> None:
    """Republish stored transactions, using the original ingestion time as the arrival time."""
    offset = F.monotonically_increasing_id()
    topic.append(
        encode_records(restore_message_fields(lake_df), offset, "ingested_at"), commit
    )
