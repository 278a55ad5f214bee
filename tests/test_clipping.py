"""Test sigma clipping against a brute-force reference and at the exact clipping threshold."""

import random
from statistics import mean, pstdev

from tallywatch.operators.clipping import compute_clipped_baselines
from tests.support import assert_same_rows, make_lake_df, lake_row, rows

_RNG = random.Random(13)
AMOUNTS = {
    "single": [7.0],
    "equal": [0.1] * 30,
    "one outlier": [10.0] * 20 + [2e10],
    "outliers on both sides": [1000.0] * 40 + [1001.0] * 40 + [1.0, 2000.0],
    "never settles": [1.0] * 20 + [4.0**power for power in range(1, 15)],
    "": [round(_RNG.lognormvariate(4, 1.5), 2) for _ in range(500)],
}


def reference_sigma_clip(amounts):
    inliers, iterations = amounts, 0
    while iterations < 10:
        center, max_deviation = mean(inliers), 2.5 * pstdev(inliers)
        next_inliers = [
            amount for amount in inliers if abs(amount - center) <= max_deviation
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, iterations = next_inliers, iterations + 1
    return (
        len(inliers),
        len(amounts) - len(inliers),
        iterations,
        mean(inliers),
        mean(inliers) + 2.5 * pstdev(inliers),
    )


def test_clipping_matches_brute_force(spark):
    payments = [
        lake_row(amount, account=name)
        for name, amounts in AMOUNTS.items()
        for amount in amounts
    ]
    ignored_rows = [
        lake_row(0),
        lake_row(-5),
        lake_row(None),
        lake_row(5, account=None),
    ]
    result_df = compute_clipped_baselines(make_lake_df(spark, payments + ignored_rows))
    assert_same_rows(
        rows(result_df),
        [(name, *reference_sigma_clip(amounts)) for name, amounts in AMOUNTS.items()],
    )


def test_keeps_amounts_at_exact_threshold_regardless_of_account_size(spark):
    """With two amounts in a 25:4 ratio, the rarer is 2.5 standard deviations from the mean."""
    accounts = [(44.35, 547.07, repeats) for repeats in (1, 1724, 1725)] + [
        (1000.0, 1000.01, 1725)
    ]
    accounts += [(*_RNG.sample(AMOUNTS[""], 2), 1) for _ in range(60)]
    payments = [
        lake_row(amount, account=str(account_id))
        for account_id, (common_amount, rare_amount, repeats) in enumerate(accounts)
        for amount in ([common_amount] * 25 + [rare_amount] * 4) * repeats
    ]
    actual = rows(
        compute_clipped_baselines(make_lake_df(spark, payments)),
        "kept_count",
        "removed_count",
    )
    assert sorted(actual) == [(29, 0)] * 61 + [(49_996, 0), (50_025, 0), (50_025, 0)]
