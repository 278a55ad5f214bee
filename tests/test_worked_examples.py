"""Test the built-in queries on small edge-case datasets with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tallywatch.plans import (
    accounts,
    blind_spots,
    dashboard,
    history,
    lake,
    messages,
)
from tests.support import (
    alert,
    assert_same_rows,
    at,
    lake_row,
    message,
    record,
    rows,
    write_export,
)

HOUR, DAY, MICRO = 3600, 86_400, 0.000001
TODAY = date(2026, 2, 21)
TOMORROW = date(2026, 2, 22)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares all or selected columns."""

    def assert_query_result(query, expected, columns="", **tables):
        result_df = query(spark, write_export(tmp_path, **tables))
        assert_same_rows(rows(result_df, *columns.split()), expected)

    return assert_query_result


def paid(transaction_id, amount, seconds=0, **overrides):
    return lake_row(amount, seconds, transaction_id=transaction_id, **overrides)


def test_partition_skew_distinguishes_empty_and_null_keys(check):
    keyed_records = [
        record(n, 0, "ab") | {"record_key": key}
        for n, key in enumerate([b"", b"", b"k"])
    ]
    expected = [(0, 3, 0.75, 6, 0, 2, 2), (1, 1, 0.25, 0, 1, 0, 0)]
    check(
        messages.topic_partition_skew,
        expected,
        topic_records=[*keyed_records, record(0, 0, None, 1)],
    )


def test_dedupe_prefers_latest_ingestion_then_largest_amount_and_keeps_null_ids(check):
    transactions = [
        paid("a", 9),
        paid("a", 1, 5),
        paid("b", None),
        paid("b", -2),
        *[paid(None, 3)] * 2,
    ]
    expected = [("a", 1.0, 2), ("b", -2.0, 2), (None, 3.0, 1), (None, 3.0, 1)]
    check(
        lake.dedupe_lake,
        expected,
        "transaction_id amount copies",
        lake_transactions=transactions,
    )


def test_transaction_id_is_reported_as_reused_only_when_rows_conflict(check):
    transactions = [
        paid("copy", 1),
        paid("copy", 1, 9),
        paid("sum", 1),
        paid("sum", 2, 9),
    ]
    transactions += [paid("payer", 1), paid("payer", 1, account="B")]
    expected = [("sum", 2, 1.0, 2.0, False, at(0), at(9))]
    expected += [("payer", 2, 1.0, 1.0, True, at(0), at(0))]
    check(lake.reused_transaction_ids, expected, lake_transactions=transactions)


def test_repartition_assigns_late_rows_to_event_date_and_groups_null_dates(check):
    transactions = [
        lake_row(1),
        lake_row(None, ingested_at=at(DAY)),
        lake_row(4, event_time=None),
    ]
    expected = [(TODAY, 2, 1.0, 1, 2), (None, 1, 4.0, 0, 1)]
    check(lake.repartition_lake_by_event_date, expected, lake_transactions=transactions)


def test_quality_profile_counts_duplicate_id_on_day_it_recurs(check):
    transactions = [
        paid("a", -1, account="x" * 21),
        paid("a", 0, DAY, account="🙂" * 20, currency="myr"),
    ]
    transactions.append(paid(None, None, account=None, event_time=None, currency=None))
    expected = [
        (TODAY, 2, 1, 1, 1, 1, 1, 1, 1, 0),
        (TOMORROW, 1, 0, 0, 0, 0, 0, 0, 1, 1),
    ]
    check(lake.lake_quality_profile, expected, lake_transactions=transactions)


def test_ingestion_lag_percentiles_are_not_interpolated(check):
    lags = [-MICRO, *range(2, 19), 300, 300 + MICRO]
    transactions = [lake_row(1, event_time=at(-lag)) for lag in lags] + [
        lake_row(1, event_time=None)
    ]
    expected = [(at(0), 20, 10.0, 300.0, 300.000001, 1, 1)]
    check(lake.ingestion_lag_report, expected, lake_transactions=transactions)


def test_reconciliation_ignores_records_not_yet_due_in_lake(check):
    events = [
        ("lost", 60),
        ("early", 60 + MICRO),
        ("twice", 1),
        ("twice", 2),
        ("once", 3),
        ("ok", 4),
    ]
    records = [
        record(n, seconds, message(1, transaction_id=txn_id))
        for n, (txn_id, seconds) in enumerate(events)
    ]
    transactions = [
        paid(txn_id, 1, 60) for txn_id in ("twice", "once", "once", "ok", "unsent")
    ]
    expected = [
        ("lost", 1, 0, at(60), "missing"),
        ("twice", 2, 1, at(1), "fewer"),
        ("once", 1, 2, at(3), "more"),
    ]
    check(
        lake.reconcile_topic_with_lake,
        expected,
        topic_records=records,
        lake_transactions=transactions,
    )


def test_rolling_sum_drops_hourly_total_after_24_hours(check):
    expected = [(at(0), 10, None, 10), (at(HOUR), 0, -10, 10), (at(DAY), 3, 3, 3)]
    expected += [(at(hour * HOUR), 0, 0, 10) for hour in range(2, 24)]
    columns = "hour_start total_at_risk volume_change at_risk_24h"
    alerts = [alert(1, HOUR - 1, "10"), alert(2, DAY, "3")]
    check(dashboard.hourly_dashboard_history, expected, columns, stored_alerts=alerts)


def test_top_accounts_break_ties_by_code_point_and_compute_share_over_all_accounts(
    check,
):
    alerts = [
        alert(n, 0, "5", account_id) for n, account_id in enumerate("abcdefghiZ")
    ] + [alert(99, 0, "50")]
    expected = [(1, "A", 0.5)] + [
        (rank, account_id, 0.05) for rank, account_id in enumerate("Zabcdefgh", 2)
    ]
    columns = "place account_id volume_share"
    check(dashboard.top_accounts_per_hour, expected, columns, stored_alerts=alerts)


def test_one_minute_gap_ends_alert_episode(check):
    alerts = [
        alert(1, 60, "1"),
        alert(2, 60, "99"),
        alert(3, 120, "2"),
        alert(4, 240, "4"),
    ]
    expected = [("A", at(0), at(120), 2, 3, 2, 4), ("A", at(180), at(240), 1, 4, 4, 2)]
    check(dashboard.alert_episodes, expected, stored_alerts=alerts)


def test_repeat_offender_counts_as_recent_for_seven_days(check):
    alerts = [alert(n, day * DAY) for n, day in enumerate([0, 0, 7, 15])]
    expected = [(TODAY, 1, 1, 0, 0), (date(2026, 2, 28), 1, 0, 1, 0)]
    expected += [(date(2026, 3, 8), 1, 0, 0, 1)]
    check(dashboard.repeat_offenders_by_day, expected, stored_alerts=alerts)


def test_detection_delay_over_one_minute_counts_as_slow(check):
    alerts = [
        alert(n, delay, window_end=at(0)) for n, delay in enumerate([60, 90, HOUR])
    ]
    expected = [(TODAY, 3, 1250.0, 3600.0, 2, 1)]
    check(dashboard.detection_delay_report, expected, stored_alerts=alerts)


def test_review_backlog_uses_latest_decision_and_escalation_does_not_close_alert(check):
    review_specs = [
        (1, "cleared", 1),
        (1, "confirmed", 2),
        (1, "escalated", 3),
        (2, "escalated", 5),
    ]
    reviews = [
        {
            "review_id": hour,
            "alert_id": alert_id,
            "verdict": verdict,
            "reviewed_at": at(hour * HOUR),
        }
        for alert_id, verdict, hour in review_specs
    ]
    tables = {
        "stored_alerts": [alert(n, 0, "10") for n in (1, 2, 3)],
        "alert_reviews": reviews,
    }
    check(dashboard.alert_review_backlog, [(TODAY, 1, 0, 2, 1, 20, 3.0)], **tables)


def test_profiles_include_accounts_present_in_only_one_table(check):
    transactions = [
        lake_row(0.25, merchant_category="b"),
        lake_row(None, DAY, merchant_category="B"),
    ]
    transactions += [lake_row(-1, event_time=None, merchant_category=None)] * 2
    expected = [
        ("A", 4, -1.75, 0.25, 2, at(DAY), "B", 0, None),
        ("B", 0, 0.0, None, 0, None, None, 1, at(5)),
    ]
    tables = {
        "lake_transactions": transactions,
        "stored_alerts": [alert(1, 5, account="B")],
    }
    check(accounts.account_profiles, expected, **tables)


def test_alert_evidence_flags_tied_rows_at_first_threshold_crossing_only(check):
    transactions = [
        paid("a", 10000),
        paid("b", 1, 1),
        paid("c", 1, 1),
        paid("d", -9, 2),
        paid("e", 8, 3),
    ]
    expected = [
        ("a", 10000.0, False),
        ("b", 10002.0, True),
        ("c", 10002.0, True),
        ("d", 9993.0, False),
        ("e", 10001.0, False),
    ]
    columns = "transaction_id running_total is_tipping"
    check(
        history.alert_evidence,
        expected,
        columns,
        lake_transactions=[*transactions, paid("f", 1, 60)],
    )


def test_all_categories_in_alerted_window_are_at_risk(check):
    transactions = [
        lake_row(6000),
        lake_row(6000),
        lake_row(-5, merchant_category=None),
        lake_row(7, 60),
    ]
    expected = [("dining", 3, 2, 12000.0, 1), (None, 1, 1, -5.0, 1)]
    check(history.at_risk_by_category, expected, lake_transactions=transactions)


def test_longer_backtest_windows_aggregate_across_minute_boundaries(check):
    expected = [
        (
            minutes,
            threshold,
            2 if minutes == 1 else 1,
            10000 if minutes > 1 and threshold == 5000 else 0,
        )
        for minutes in (1, 5, 15, 60)
        for threshold in (5000, 10000, 20000, 50000)
    ]
    transactions = [lake_row(5000, 0), lake_row(5000, 299)]
    columns = "window_minutes threshold window_count at_risk_volume"
    check(history.threshold_backtest, expected, columns, lake_transactions=transactions)


def test_label_ties_resolve_to_fraud_and_totals_include_unlabelled_rows(check):
    transactions = [
        paid("fraud", 3000),
        paid("unlabelled", 3000),
        paid("fine", 3000, 60),
    ]
    label_specs = [
        ("fraud", True, 0),
        ("fraud", False, 0),
        ("fine", False, 0),
        ("fine", None, 9),
    ]
    labels = [
        {"transaction_id": txn_id, "is_fraud": is_fraud, "labelled_at": at(seconds)}
        for txn_id, is_fraud, seconds in label_specs
    ]
    expected = [(2500, 1, 1, 0, 0, 0.5, 1.0), (5000, 1, 0, 0, 1, 1.0, 1.0)]
    expected += [
        (threshold, 0, 0, 1, 1, None, 0.0) for threshold in (10000, 20000, 50000)
    ]
    tables = {"lake_transactions": transactions, "transaction_labels": labels}
    check(history.rule_precision_recall, expected, **tables)


def test_late_record_alerts_in_different_event_time_and_arrival_time_windows(check):
    events = [
        (60, "late", at(59).isoformat()),
        (0, "prompt", at(0).isoformat()),
        (0, "undated", "?"),
    ]
    records = [
        record(n, seconds, message(11000, account_id, timestamp=ts))
        for n, (seconds, account_id, ts) in enumerate(events)
    ]
    expected = [
        ("late", at(0), None, 11000.0, "event_only"),
        ("late", at(60), 11000.0, None, "arrival_only"),
        ("prompt", at(0), 11000.0, 11000.0, "both"),
        ("undated", at(0), 11000.0, None, "arrival_only"),
    ]
    check(history.compare_alert_clocks, expected, topic_records=records)


def test_rolling_minute_excludes_payment_exactly_60_seconds_old(check):
    gaps = {"inside": 60 - MICRO, "outside": 60, "alerted": 1}
    transactions = [
        lake_row(6000, 30 + offset, account_id)
        for account_id, gap in gaps.items()
        for offset in (0, gap)
    ]
    expected = [("inside", at(90 - MICRO), 12000.0, 2)]
    check(blind_spots.rolling_minute_misses, expected, lake_transactions=transactions)


def test_refund_masks_window_when_net_total_drops_to_threshold(check):
    transactions = [
        lake_row(10001),
        lake_row(-1),
        lake_row(None),
        lake_row(10002, 60),
        lake_row(-1, 60),
    ]
    expected = [("A", at(0), 10001.0, -1.0, 10000.0, 1, 3)]
    check(blind_spots.refund_masked_windows, expected, lake_transactions=transactions)


def test_near_threshold_bounds_are_inclusive(check):
    totals = [8999.99, 9000, 10000, 9500, 10000.01]
    transactions = [lake_row(total, 60 * n) for n, total in enumerate(totals)]
    transactions += [lake_row(9500, 60 * n, "twice") for n in range(2)]
    expected = [("A", TODAY, 3, 28500.0, at(60), at(180), 1)]
    check(blind_spots.near_threshold_accounts, expected, lake_transactions=transactions)


def test_duplicate_id_counts_once_per_window_with_largest_amount(check):
    transactions = [
        paid("a", 8000),
        paid("a", 3000),
        *[paid(None, 1000)] * 2,
        paid("a", 11000, 60),
    ]
    expected = [("A", at(0), 13000.0, 10000.0, 1, False)]
    check(blind_spots.duplicate_driven_alerts, expected, lake_transactions=transactions)


def test_lookalike_matching_normalizes_case_whitespace_and_character_width(check):
    transactions = [
        lake_row(1, account=account_id)
        for account_id in ("a1", "a1", "A1 ", "Ａ１", "B", "B")
    ]
    check(
        blind_spots.lookalike_accounts,
        [("A1", 3, "a1", 4, 2)],
        lake_transactions=transactions,
    )


def test_fx_conversion_uses_highest_tied_rate_and_inclusive_valid_from(check):
    rate_specs = [
        ("USD", 10, 4.0),
        ("usd ", 10, 5.0),
        ("USD", 20, 0.0),
        ("USD", 31, 9.0),
    ]
    quotes = [
        {"currency": currency, "valid_from": at(seconds), "myr_per_unit": rate}
        for currency, seconds, rate in rate_specs
    ]
    transactions = [
        lake_row(1000.01, seconds, currency="Usd") for seconds in (10 - MICRO, 10, 30)
    ]
    tables = {"lake_transactions": transactions, "fx_rates": quotes}
    check(
        blind_spots.currency_converted_alerts, [("A", at(0), 10000.1, 3, 1)], **tables
    )


def test_baseline_looks_back_exactly_72_hours_and_handles_large_amounts(check):
    cases = {
        "edge": (10, 50.01, 72 * HOUR),
        "expired": (10, 50.01, 72 * HOUR + 60),
        "five times": (10, 50, 600),
        "huge": (1e22, 1e24, 600),
    }
    transactions = [
        lake_row(latest_amount, seconds, account_id)
        for account_id, (_, latest_amount, seconds) in cases.items()
    ]
    transactions += [
        lake_row(case[0], 60 * n, account_id)
        for account_id, case in cases.items()
        for n in range(10)
    ]
    expected = [
        ("edge", at(72 * HOUR), 50.01, 10, 10.0),
        ("huge", at(600), 1e24, 10, 1e22),
    ]
    check(
        blind_spots.baseline_deviation_alerts, expected, lake_transactions=transactions
    )


def test_baseline_raises_on_decimal_overflow(check):
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        check(
            blind_spots.baseline_deviation_alerts,
            [],
            lake_transactions=[lake_row(1e40)],
        )
