"""Test running aggregates, ranks and time-range aggregates against brute-force results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallywatch.functions.times import MICROSECOND, MINUTE, floor_time
from tallywatch.operators.running import (
    MAX,
    MIN,
    SUM,
    with_running_aggregates,
    aggregate_time_ranges,
    with_rank,
)
from tests.support import assert_same_rows, make_lake_df, lake_row, rows

AGGREGATIONS = {"total": SUM, "least": MIN, "most": MAX}


@pytest.fixture(scope="module")
def payments():
    rng = random.Random(3)
    return [
        lake_row(
            rng.choice([None, rng.randint(-50, 50)]),
            10 * rng.randint(-30, 30) + rng.choice([0, 0, 1e-6, -1e-6, 0.5]),
            rng.choice(["hot", "hot", "B", "C"]),
        )
        for _ in range(400)
    ]


def compute_expected_aggregates(payments, account_id, time_filter):
    amounts = [
        row["amount"]
        for row in payments
        if row["account_id"] == account_id
        and row["amount"] is not None
        and time_filter(row["event_time"])
    ]
    return (sum(amounts), min(amounts), max(amounts)) if amounts else (None,) * 3


def create_events_df(spark, payments):
    return make_lake_df(spark, payments).withColumns(
        dict.fromkeys(AGGREGATIONS, F.col("amount"))
    )


@pytest.mark.parametrize("lengths", [[], [MINUTE], [MINUTE, MINUTE / 4]], ids=len)
def test_running_aggregates_span_buckets_and_include_tied_timestamps(
    spark, payments, lengths
):
    buckets = [floor_time("event_time", length) for length in lengths]
    result_df = with_running_aggregates(
        create_events_df(spark, payments),
        ["account_id"],
        ["event_time"],
        buckets,
        AGGREGATIONS,
    )
    event_keys = [(row["account_id"], row["event_time"]) for row in payments]
    assert_same_rows(
        rows(result_df, "account_id", "event_time", *AGGREGATIONS),
        [
            (
                account_id,
                ts,
                *compute_expected_aggregates(payments, account_id, ts.__ge__),
            )
            for account_id, ts in event_keys
        ],
    )


@pytest.mark.parametrize(
    "start", [-MINUTE, MICROSECOND - MINUTE, timedelta(0), MICROSECOND, MINUTE]
)
def test_time_ranges_include_start_and_exclude_end(spark, payments, start):
    events_df = create_events_df(spark, payments)
    result_df = aggregate_time_ranges(
        events_df,
        events_df,
        ["account_id"],
        "event_time",
        start=start,
        length=MINUTE,
        folds=AGGREGATIONS,
    )

    def make_range_filter(anchor_time):
        return lambda event_time: start <= event_time - anchor_time < start + MINUTE

    event_keys = {(row["account_id"], row["event_time"]) for row in payments}
    assert_same_rows(
        rows(result_df),
        [
            (
                account_id,
                ts,
                *compute_expected_aggregates(
                    payments, account_id, make_range_filter(ts)
                ),
            )
            for account_id, ts in event_keys
        ],
    )


def test_large_amount_outside_time_range_causes_no_rounding_error(spark):
    events_df = make_lake_df(
        spark, [lake_row(1e18, 1), lake_row(0.01, 30), lake_row(0.02, 70)]
    )
    result_df = aggregate_time_ranges(
        events_df,
        events_df.filter("amount = 0.02"),
        ["account_id"],
        "event_time",
        start=-MINUTE,
        length=MINUTE,
        folds={"amount": SUM},
    )
    assert rows(result_df, "amount") == [(0.01,)]


def test_rank_is_one_plus_count_of_larger_values(spark):
    rng = random.Random(5)
    amounts = [
        rng.choice([-1, 0, 1, 1]) * (10_000 + rng.randrange(90)) for _ in range(300)
    ]
    ranked_df = with_rank(make_lake_df(spark, map(lake_row, amounts)), "amount", "rank")
    expected = [
        (amount, 1 + sum(other > amount for other in amounts)) for amount in amounts
    ]
    assert_same_rows(rows(ranked_df, "amount", "rank"), expected)
