"""Test detection rule edge cases, using one account per case."""

from datetime import timedelta

import pytest

from tallywatch import Rule
from tallywatch.operators.detection import detect, aggregate_windows
from tests.support import at, make_lake_df, lake_row, rows

# Each case holds payments as (amount, seconds) and the expected alert as (total, count) or None.
CASES = {
    "at the threshold": ([(6000, 1), (4000, 2)], None),
    "one cent over": ([(6000, 1), (4000.01, 2)], (10000.01, 2)),
    "one large payment": ([(15000, 0)], (15000.0, 1)),
    "rounded before comparing": ([(10000.004, 1)], None),
    "just under the half cent": ([(10000.005, 1)], None),
    "rounded up past it": ([(10000.006, 1)], (10000.01, 1)),
    "both ends of a window": ([(6000, 0), (6000, 59.999999)], (12000.0, 2)),
    "split by the boundary": ([(6000, 59.999999), (6000, 60)], None),
    "netted off by a refund": ([(12000, 1), (-3000, 2)], None),
    "zero and null amounts": ([(10001, 1), (0, 2), (None, 3)], (10001.0, 3)),
    "repeated": ([(6000, 1), (6000, 1)], (12000.0, 2)),
}


def test_edge_cases(spark):
    input_rows = [
        lake_row(*payment, name)
        for name, (payments, _) in CASES.items()
        for payment in payments
    ]
    alerts = {
        name: fields for name, *fields in rows(detect(make_lake_df(spark, input_rows)))
    }
    assert alerts == {
        name: [*alert, at(0), at(60), at(60)]
        for name, (_, alert) in CASES.items()
        if alert
    }


def test_sums_currencies_without_conversion(spark):
    payments_df = make_lake_df(spark, [lake_row(6000), lake_row(5000, currency="USD")])
    assert rows(detect(payments_df), "total_amount") == [(11000.0,)]


def test_drops_null_account_or_event_time_but_keeps_empty_account_id(spark):
    payments = [
        lake_row(1, account=None),
        lake_row(2, event_time=None),
        lake_row(3, account=""),
    ]
    totals_df = aggregate_windows(make_lake_df(spark, payments))
    assert rows(totals_df, "account_id", "total_amount") == [("", 3.0)]


def test_window_and_threshold_are_configurable(spark):
    payments_df = make_lake_df(
        spark, [lake_row(60, 10), lake_row(60, 290), lake_row(60, 300)]
    )
    alerts_df = detect(payments_df, Rule(threshold=100, window=timedelta(minutes=5)))
    assert rows(alerts_df) == [("A", 120.0, 2, at(0), at(300), at(300))]


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="positive length"):
        Rule(window=timedelta(0))
