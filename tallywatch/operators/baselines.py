"""Per-account spending baselines and limits computed from transaction history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.money import cents
from tallywatch.functions.times import to_micros
from tallywatch.operators.detection import WINDOW_KEYS, aggregate_windows
from tallywatch.rule import STANDARD_RULE, Rule


def find_baseline_deviations(
    transactions: DataFrame,
    rule: Rule = STANDARD_RULE,
    lookback: timedelta = timedelta(hours=72),
    min_windows: int = 10,
    factor: int = 5,
) -> DataFrame:
    """Find windows whose total exceeds ``factor`` times the account's mean over ``lookback``.

    The per-account sort has one row per window, so it is bounded by the time range. The rolling
    mean uses the difference of two cumulative sums in exact cents, because Spark would recompute
    a sliding frame for every row. Sums beyond 38 digits raise an overflow error.
    """
    totals = aggregate_windows(transactions, rule).withColumns(
        {
            "cents": cents("total_amount").cast("decimal(38,0)"),
            "at": F.unix_micros("window_start"),
        }
    )
    window_spec = Window.partitionBy("account_id").orderBy("at")
    preceding_frame = window_spec.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = window_spec.rangeBetween(
        Window.unboundedPreceding, -to_micros(lookback) - 1
    )

    def aggregate_over_lookback(agg_expr: Column) -> Column:
        return agg_expr.over(preceding_frame) - F.coalesce(
            agg_expr.over(expired_frame), F.lit(0)
        )

    baseline_windows = F.col("baseline_windows")
    baseline_cents = F.col("baseline_cents")
    return (
        totals.withColumns(
            {
                "baseline_windows": aggregate_over_lookback(F.count("*")),
                "baseline_cents": aggregate_over_lookback(F.sum("cents")),
            }
        )
        .filter(
            (baseline_windows >= min_windows)
            & (baseline_cents > 0)
            & (F.col("cents") * baseline_windows > baseline_cents * factor)
        )
        .select(
            *WINDOW_KEYS,
            "total_amount",
            "baseline_windows",
            (baseline_cents.cast("double") / baseline_windows / 100.0).alias(
                "baseline_mean"
            ),
        )
    )


def compute_account_limits(
    history: DataFrame,
    rule: Rule = STANDARD_RULE,
    min_windows: int = 10,
    peak_multiplier: float = 2.0,
    min_limit: float = 1_000.0,
) -> DataFrame:
    """Compute ``account_limit`` as a multiple of the peak total, given enough account history."""
    limit = F.greatest(F.max("total_amount") * peak_multiplier, F.lit(min_limit))
    return (
        aggregate_windows(history, rule)
        .groupBy("account_id")
        .agg(F.count("*").alias("windows"), limit.alias("account_limit"))
        .filter(F.col("windows") >= min_windows)
        .drop("windows")
    )
