"""Test money and timestamp column expressions."""

import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallywatch.functions.columns import magnitude_bucket
from tallywatch.functions.money import money_text, round_money
from tallywatch.functions.times import (
    MINUTE,
    ceil_time,
    floor_time,
    format_instant,
    parse_instant,
)
from tests.support import at, rows


@pytest.fixture
def evaluate(spark):
    def apply_to_literals(column_fn, inputs):
        (row,) = rows(
            spark.range(1).select(
                F.array(*(column_fn(F.lit(value)) for value in inputs))
            )
        )
        return dict(zip(inputs, row[0]))

    return apply_to_literals


def test_round_money_uses_binary_value_and_rounds_ties_toward_positive_infinity(
    evaluate,
):
    expected = {
        10000.004: 10000.0,
        10000.005: 10000.0,
        10000.006: 10000.01,
        0.125: 0.13,
        -0.125: -0.12,
        -0.004: 0.0,
    }
    assert evaluate(round_money, expected) == expected


def test_round_money_handles_cents_beyond_bigint_range(evaluate):
    amounts = [9.3e16, -9.3e16, 1.5e300]
    expected = {
        amount: float(math.floor(amount * 100 + 0.5)) / 100 for amount in amounts
    }
    assert evaluate(round_money, amounts) == expected


def test_money_text(evaluate):
    expected = {
        Decimal("1234567.80"): "MYR 1,234,567.80",
        Decimal("-0.05"): "MYR -0.05",
        Decimal("12345678901234567890.01"): "MYR 12,345,678,901,234,567,890.01",
    }
    assert evaluate(money_text, expected) == expected


def test_format_instant_omits_trailing_zero_fraction_groups(evaluate):
    expected = {
        at(0): "2026-02-21T10:00:00Z",
        at(5.12): "2026-02-21T10:00:05.120Z",
        at(0.0001): "2026-02-21T10:00:00.000100Z",
        at(0.001): "2026-02-21T10:00:00.001Z",
    }
    assert evaluate(format_instant, expected) == expected


def test_parse_instant_applies_offset_and_truncates_to_microseconds(evaluate):
    expected = {
        "2026-02-21T10:00:00Z": at(0),
        "2026-02-21T18:00:00.1234569+08:00": at(0.123456),
        "2026-02-21T04:30:01.5-05:30": at(1.5),
    }
    assert evaluate(parse_instant, expected) == expected


def test_parse_instant_returns_null_for_invalid_input(evaluate):
    invalid_inputs = [
        "",
        "2026-02-21",
        "2026-02-21T10:00:00",
        "2026-02-21 10:00:00Z",
        "2026-02-30T10:00:00Z",
        "2026-02-21T24:00:00Z",
        "2026-02-21T10:00:00.1234567890Z",
        "2026-02-21T10:00:00Z\n",
    ]
    assert set(evaluate(parse_instant, invalid_inputs).values()) == {None}


def test_floor_and_ceil_time_handle_boundaries_and_pre_epoch_timestamps(evaluate):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC)
    floors = {
        at(60): at(60),
        at(59.999999): at(0),
        pre_epoch: pre_epoch - timedelta(seconds=30),
    }
    ceilings = {
        at(60): at(60),
        at(0.000001): at(60),
        pre_epoch: pre_epoch + timedelta(seconds=30),
    }
    assert evaluate(lambda timestamp: floor_time(timestamp, MINUTE), floors) == floors
    assert (
        evaluate(lambda timestamp: ceil_time(timestamp, MINUTE), ceilings) == ceilings
    )


def test_magnitude_bucket_is_monotonic(evaluate):
    sorted_values = [-1e9, -5.0, -0.1, 0.0, 3.0, 1e300]
    buckets = list(
        evaluate(lambda value: magnitude_bucket(value, 4), sorted_values).values()
    )
    assert buckets == sorted(buckets)
