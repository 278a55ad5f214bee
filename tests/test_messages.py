"""Tests for encoding, decoding and publishing. All payloads, valid or corrupt, are synthetic."""

import json
import math
import random
import re
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tallywatch import schemas
from tallywatch.functions.wire import FIELDS, TEXT_FIELDS
from tallywatch.jobs.publishing import publish_payments, start_publisher
from tallywatch.operators import messages
from tallywatch.plans.messages import publish_transactions, replay_lake_to_topic
from tallywatch.sources.topics import FolderLog, FolderTopic
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    message,
    record,
    make_records_df,
    round_money,
    rows,
    sql_rows,
)

PAYLOADS = {
    b'{"account_id":"A","amount":1,"x":2}': None,
    b'{"account_id":"A"} trailing } text': None,
    b' \t\r\n{ "account_id" : "" , "amount" : "12.5" , "timestamp" : "soon" }': None,
    b'{"account_id":1.50,"amount":1E2,"currency":true,"transaction_id":-0}': None,
    b'{"account_id":"{a=","currency":"=","merchant_category":"[\\"b\\": 1]"}': None,
    b'{"account_id":{"a":1},"account_id":"A","amount":"x","amount":null}': None,
    b'{"\\u0061ccount_id":"\\u00e9\\\\","x":[{"account_id":[1e5,"a:1"]}],"timestamp":1e999}': None,
    b'{"account_id":7,"memo":"' + b'long \\" ' * 20_000 + b'"}': None,
    b"": "empty",
    b" \r\n": "empty",
    b" null ": "skipped",
    b"null x": "malformed",
    b'[{"account_id":"A"}]': "malformed",
    b'{"account_id":"A"': "malformed",
    b'{"account_id":"A",}': "malformed",
    b"{'account_id':'A'}": "malformed",
    b'{"account_id":"A","x":NaN}': "malformed",
    b'{"account_id":"A","amount":01}': "malformed",
    b'{"account_id":"A"} \xff': "malformed",
    b'\xef\xbb\xbf{"account_id":"A"}': "malformed",
    b'{"account_id":"A","amount":" 1"}': "bad_field",
    b'{"account_id":"A","amount":"NaN"}': "bad_field",
    b'{"account_id":"A","amount":true}': "bad_field",
    b'{"account_id":"A","amount":1e999}': "bad_field",
    b'{"currency":[]}': "bad_field",
    b"{}": "no_account",
    b'{"Account_id":"A"}': "no_account",
    b'{"account_id":"A","account_id":null}': "no_account",
}


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_leading_object(payload: bytes) -> dict | None:
    def reject(name):
        raise ValueError(name)

    decoder = json.JSONDecoder(
        parse_float=RawJsonNumber, parse_int=RawJsonNumber, parse_constant=reject
    )
    try:
        value, _ = decoder.raw_decode(payload.decode().lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_decode(payload: bytes) -> str | tuple:
    """Return the payload's error code, or its six decoded fields if it is valid."""
    fields = parse_leading_object(payload)
    if fields is None:
        return {b"": "empty", b"null": "skipped"}.get(
            payload.strip(b" \t\r\n"), "malformed"
        )
    amount = "0" if fields.get("amount") is None else fields["amount"]
    pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    if not (isinstance(amount, str) and re.fullmatch(pattern, amount)) or math.isinf(
        float(amount)
    ):
        return "bad_field"
    if any(isinstance(fields.get(name), dict | list) for name in TEXT_FIELDS):
        return "bad_field"
    if fields.get("account_id") is None:
        return "no_account"
    values = (
        float(amount) if name == "amount" else fields.get(name) for name in FIELDS
    )
    return tuple(
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )


@pytest.fixture(scope="module")
def mutated_payloads() -> list[bytes]:
    rng = random.Random(7)
    tokens = [
        b"",
        *(bytes([byte]) for byte in b'{}[]":,\\ 0.-e=\n'),
        b"null",
        b'"amount":',
    ]
    payloads = list(PAYLOADS)
    for payload in rng.choices(
        [base for base in PAYLOADS if 0 < len(base) < 200], k=20_000
    ):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos] + rng.choice(tokens) + payload[pos + rng.randrange(2) :]
            )
        payloads.append(payload)
    return payloads


def payloads_to_records(spark, payloads):
    return make_records_df(
        spark, (record(n, 0, payload) for n, payload in enumerate(payloads))
    )


def test_decoding_reports_first_matching_error(spark):
    decoded = messages.decode_records(payloads_to_records(spark, [*PAYLOADS, None]))
    assert dict(rows(decoded, "payload", "problem")) == PAYLOADS | {None: "empty"}


def test_decoding_matches_python_parser_on_mutated_payloads(spark, mutated_payloads):
    decoded = messages.decode_records(payloads_to_records(spark, mutated_payloads))
    for payload, problem, *fields in rows(decoded, "payload", "problem", *FIELDS):
        assert (problem or tuple(fields)) == reference_decode(payload), payload


def test_schema_drift_matches_python_parser_on_mutated_payloads(
    spark, mutated_payloads
):
    types = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    expected = Counter(
        (name, types.get(type(value), "null"))
        for payload in mutated_payloads
        for name, value in (parse_leading_object(payload) or {}).items()
    )
    drift = messages.profile_schema_drift(payloads_to_records(spark, mutated_payloads))
    assert {
        (name, json_type): count for name, json_type, count, *_ in rows(drift)
    } == expected


def test_fail_on_bad_raises_for_invalid_record_but_skips_json_null(spark):
    def count_valid(payloads):
        decoded = messages.decode_records(
            payloads_to_records(spark, payloads), fail_on_bad=True
        )
        return messages.get_valid_transactions(decoded).count()

    assert count_valid([message(1), "null"]) == 1
    with pytest.raises(
        PySparkException, match=r"\(no_account\) at partition 0, offset 1"
    ):
        count_valid([message(1), "{}"])


def format_iso_timestamp(timestamp):
    if timestamp is None:
        return None
    precision = "microseconds" if timestamp.microsecond % 1000 else "milliseconds"
    return (
        timestamp.isoformat(timespec=precision)
        .replace("+00:00", "Z")
        .replace(".000Z", "Z")
    )


def assert_valid_message(key, payload, *fields):
    assert list(json.loads(payload).items()) == list(zip(FIELDS, fields))
    assert key == fields[1]
    assert "\n" not in payload


def test_each_request_is_published_once_with_unique_id(spark, any_export):
    published = rows(publish_transactions(spark, any_export))
    for _, *values in published:
        assert_valid_message(*values)
    assert len({uuid.UUID(row[3]) for row in published}) == len(published)

    request_rows = sql_rows("FROM payment_requests", any_export)
    assert {row[0]: row[4:] for row in published} == {
        req_id: (
            account,
            round_money(amount),
            currency,
            category,
            format_iso_timestamp(created_at),
        )
        for req_id, account, amount, currency, category, created_at in request_rows
    }


def test_lake_replay_to_topic_preserves_transactions(spark, any_export):
    published = rows(replay_lake_to_topic(spark, any_export))
    for values in published:
        assert_valid_message(*values)
    assert Counter(row[2:] for row in published) == Counter(
        (
            txn_id,
            account,
            amount or 0.0,
            currency,
            category,
            format_iso_timestamp(event_time),
        )
        for txn_id, account, amount, currency, category, event_time, _ in sql_rows(
            "FROM lake_transactions", any_export
        )
    )


def requests(spark, *request_ids):
    values = (
        {"request_id": i, "amount": 1.0, "created_at": at(i)} for i in request_ids
    )
    return make_df(spark, schemas.PAYMENT_REQUEST, values)


def test_payment_timestamp_defaults_to_current_time(spark):
    ((timestamp,),) = rows(
        messages.payments_to_transactions(requests(spark, 1)), "timestamp"
    )
    assert abs(datetime.fromisoformat(timestamp) - datetime.now(UTC)) < timedelta(
        minutes=1
    )


def test_publishing_is_idempotent_per_load_name(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for load_name, request_id in [("monday", 1), ("monday", 1), ("tuesday", 2)]:
        publish_payments(requests(spark, request_id), topic, load_name)
    assert_same_rows(rows(topic.read(), "record_offset"), [(1,), (2,)])


def test_streamed_requests_are_published_exactly_once_across_restarts(spark, tmp_path):
    request_log = FolderLog(spark, f"{tmp_path}/requests", schemas.PAYMENT_REQUEST)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for request_ids in [(1, 2), (3,), ()]:
        request_log.append(requests(spark, *request_ids))
        start_publisher(
            request_log.stream(), topic, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert_same_rows(rows(topic.read(), "record_offset"), [(1,), (2,), (3,)])
