"""Heartbeat and watermark helpers for record streams.

Spark closes a window only after it sees a later row, so on an idle topic the last window would
stay open. A *heartbeat* is a record that carries only a timestamp: it has no offset, and its
payload is JSON ``null``, which the decoder skips.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.times import MILLISECOND, to_interval_string
from tallywatch.operators.messages import is_valid_record
from tallywatch.schemas import TOPIC_RECORD
from tallywatch.sources.literals import single_row_df, typed_values

# Epoch seconds for a time in the year 10680, later than any timestamp a message can contain.
_END_OF_TIME_SECONDS = 2**38


def end_of_time() -> Column:
    """Return the timestamp of a bounded log's final heartbeat, which closes all open windows."""
    return F.timestamp_seconds(F.lit(_END_OF_TIME_SECONDS))


def create_heartbeat(spark: SparkSession, timestamp: Column) -> DataFrame:
    """Create a single heartbeat, signalling that no earlier record will follow."""
    return single_row_df(spark, *_heartbeat_columns(timestamp))


def is_heartbeat() -> Column:
    """Return a predicate that matches heartbeat records."""
    return F.col("record_offset").isNull()


def with_processing_time(records: DataFrame) -> DataFrame:
    """Set ``arrived_at`` to the processing time and add a heartbeat to every micro-batch."""
    reader = records.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = reader.load(rowsPerBatch=1, numPartitions=1).select(
        _heartbeat_columns(F.col("timestamp"))
    )
    return records.unionByName(heartbeats).withColumn(
        "arrived_at", F.current_timestamp()
    )


def select_payments_and_heartbeats(
    decoded_df: DataFrame, extra_cols: Sequence[Column | str]
) -> DataFrame:
    """Select ``account_id``, ``amount`` and ``extra_cols`` from decoded records.

    Heartbeats and invalid records are kept to advance the watermark, but with a null account and
    amount. They aggregate into a group with a null total, which never exceeds a threshold.
    """
    payment_cols = (
        F.when(is_valid_record(), F.col(name)).alias(name)
        for name in ("account_id", "amount")
    )
    return decoded_df.select(*payment_cols, *extra_cols)


def by_arrival(decoded_df: DataFrame, delay: timedelta = timedelta(0)) -> DataFrame:
    """Return payments with a watermark on ``arrived_at``. The input must be in arrival order."""
    return select_payments_and_heartbeats(decoded_df, ["arrived_at"]).withWatermark(
        "arrived_at", to_interval_string(delay)
    )


def inclusive_watermark_delay(delay: timedelta) -> timedelta:
    """Return the watermark delay that still accepts rows that are exactly ``delay`` late.

    Watermarks have millisecond precision and drop rows whose timestamp equals the watermark.
    """
    return delay + MILLISECOND


def _heartbeat_columns(timestamp: Column) -> list[Column]:
    return typed_values(TOPIC_RECORD, {"payload": "null", "arrived_at": timestamp})
