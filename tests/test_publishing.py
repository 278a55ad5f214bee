"""Tests that the streaming publisher emits exactly one message per request."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallywatch import schemas
from tallywatch.jobs.publishing import start_publisher
from tallywatch.plans import messages
from tallywatch.sources.topics import FolderLog, FolderTopic
from tests.crashes import SimulatedCrash
from tests.support import assert_same_rows, at, make_df, rows


class CrashAfterPublishTopic(FolderTopic):
    """A topic that appends messages, then crashes before the publisher commits its checkpoint."""

    def append(self, records, commit=None):
        super().append(records, commit)
        raise SimulatedCrash


def test_retried_batch_adds_no_duplicates_and_preserves_ids(spark, tmp_path):
    def append_request(request_id):
        row = {"request_id": request_id, "amount": 1.0, "created_at": at(0)}
        request_log.append(make_df(spark, schemas.PAYMENT_REQUEST, [row]))

    request_log = FolderLog(spark, f"{tmp_path}/inbox", schemas.PAYMENT_REQUEST)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    start = partial(
        start_publisher, request_log.stream(), checkpoint=f"{tmp_path}/checkpoint"
    )
    append_request(1)
    with pytest.raises(StreamingQueryException):
        start(CrashAfterPublishTopic(spark, f"{tmp_path}/topic")).awaitTermination()
    (original_record,) = rows(topic.read(), "record_offset", "payload")
    append_request(2)
    for _ in range(3):
        start(topic).awaitTermination()
    first_record, (second_offset, _) = sorted(
        rows(topic.read(), "record_offset", "payload")
    )
    assert (first_record, second_offset) == (original_record, 2)


def test_streaming_publisher_matches_batch_output(spark, any_export):
    streamed = messages.stream_publish_transactions(spark, any_export)
    deterministic_cols = [
        c for c in streamed.columns if c not in ("message", "transaction_id")
    ]
    expected = rows(
        messages.publish_transactions(spark, any_export), *deterministic_cols
    )
    assert_same_rows(rows(streamed, *deterministic_cols), expected)
    assert len(set(rows(streamed, "transaction_id"))) == len(expected)
