"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tallywatch.operators.estimates import sample_windows_for_audit, find_heavy_hitters
from tallywatch.plans import estimates
from tallywatch.plans.history import WINDOW_TOTALS_SQL
from tallywatch.sources.exports import read_export
from tests.support import make_lake_df, lake_row, rows, sql_rows


def test_active_account_estimates_are_within_five_percent(spark, any_export):
    exact = sql_rows(estimates.EXACT_ACTIVE_ACCOUNTS_SQL, any_export)
    actual = {
        row[:3]: row[3]
        for row in rows(estimates.approx_active_accounts(spark, any_export))
    }
    assert set(actual) == {row[:3] for row in exact}
    for row in exact:
        assert abs(actual[row[:3]] - row[3]) <= max(2, 0.05 * row[3])


def test_quantiles_are_observed_amounts_within_rank_error(spark, any_export):
    exact = sql_rows(estimates.SORTED_AMOUNTS_SQL, any_export)
    actual = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_amount_quantiles(spark, any_export))
    }
    assert len(actual) == len(exact)
    for currency, category, amounts in exact:
        count, min_amount, *quantiles, max_amount = actual[currency, category]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_calibrated_thresholds_match_target_alert_rates(spark, any_export):
    totals = [row[3] for row in sql_rows(WINDOW_TOTALS_SQL, any_export)]
    actual = rows(estimates.approx_threshold_calibration(spark, any_export))
    assert [row[:2] for row in actual] == [
        (rate, len(totals)) for rate in (500, 100, 50, 10)
    ]
    for rate, count, threshold in actual:
        target_count = count * rate / 10_000
        tolerance = 0.0002 * count + 1
        assert threshold in (totals or [None])
        assert sum(total > threshold for total in totals) <= target_count + tolerance
        assert sum(total >= threshold for total in totals) >= target_count - tolerance


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {row[0] for row in actual} >= {
        account for account, n in exact_counts.items() if n > 0.002 * total
    }
    for account, estimate, total_rows in actual:
        assert total_rows == total
        assert (
            abs(estimate - exact_counts[account])
            <= 0.001 * total
            <= exact_counts[account]
        )


def test_finds_all_heavy_hitters(spark, any_export):
    account_rows = sql_rows("SELECT account_id FROM lake_transactions", any_export)
    exact_counts = Counter(
        account for (account,) in account_rows if account is not None
    )
    assert_heavy_hitters(
        rows(estimates.approx_heavy_accounts(spark, any_export)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    account_expr = "CASE WHEN id < 801 THEN 'just heavy' WHEN id < 1200 THEN 'light' ELSE string(id) END"
    transactions_df = spark.range(400_000).selectExpr(f"{account_expr} AS account_id")
    exact_counts = Counter(account for (account,) in rows(transactions_df))
    assert_heavy_hitters(rows(find_heavy_hitters(transactions_df)), exact_counts)


def test_samples_up_to_twenty_distinct_windows_per_stratum(spark, any_export):
    strata = defaultdict(set)
    for account, start, _, total, _ in sql_rows(WINDOW_TOTALS_SQL, any_export):
        band = "alert" if total > 10_000 else "near" if total > 5_000 else "low"
        strata[start.date(), band].add((account, start, total))

    sampled_rows = rows(estimates.sample_windows_for_review(spark, any_export))
    assert sorted(row[:4] for row in sampled_rows) == sorted(
        (*stratum, sample_index + 1, len(windows))
        for stratum, windows in strata.items()
        for sample_index in range(min(20, len(windows)))
    )
    assert all(row[4:] in strata[row[:2]] for row in sampled_rows)
    assert len({row[4:] for row in sampled_rows}) == len(sampled_rows)


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_export):
    transactions_df = read_export(spark, awkward_export, "lake_transactions")
    sampled_rows = set(rows(sample_windows_for_audit(transactions_df, seed=1)))
    assert (
        set(rows(sample_windows_for_audit(transactions_df.repartition(5), seed=1)))
        == sampled_rows
    )
    assert set(rows(sample_windows_for_audit(transactions_df, seed=2))) != sampled_rows


def test_sampling_is_approximately_uniform_within_stratum(spark):
    days = 1_000
    windows = [(0, "A"), (0, "B"), (60, "A"), (120, "A")]
    payments = [
        lake_row(1 + seconds, day * 86_400 + seconds, account)
        for day in range(days)
        for seconds, account in windows
    ]
    sample_df = sample_windows_for_audit(make_lake_df(spark, payments), seed=0, draws=1)
    sample_counts = Counter(rows(sample_df, "account_id", "total_amount"))
    four_sigma = 4 * (days * 0.25 * 0.75) ** 0.5
    assert len(sample_counts) == len(windows)
    assert all(abs(count - days / 4) < four_sigma for count in sample_counts.values())
