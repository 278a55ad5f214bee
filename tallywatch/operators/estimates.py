"""Fixed-size sketches and sampling for metrics whose exact values would need a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.times import DAY, HOUR, floor_time
from tallywatch.operators.detection import WINDOW_KEYS, aggregate_windows
from tallywatch.rule import STANDARD_RULE, Rule


def build_hourly_account_sketches(
    transactions: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of account ids per ingestion hour.

    With 14 bits a sketch takes at most 16 KB and its standard error is 0.8 percent.
    """
    # Hash the ids because the sketch skips the empty string, which is a valid account id.
    sketch = F.hll_sketch_agg(F.xxhash64("account_id"), precision_bits)
    return (
        transactions.filter(F.col("account_id").isNotNull())
        .groupBy(floor_time("ingested_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("row_count"), sketch.alias("accounts"))
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct account counts per hour, per day and overall from the hourly sketches."""
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts")), F.lit(0))
    agg_exprs = [
        sum_or_zero("row_count").alias("row_count"),
        estimate.alias("active_accounts"),
    ]
    hourly, daily = (
        sketches.groupBy(
            F.lit(grain).alias("grain"),
            floor_time("hour_start", duration).alias("period_start"),
        ).agg(*agg_exprs)
        for grain, duration in (("hour", HOUR), ("day", DAY))
    )
    overall = sketches.agg(F.lit("all").alias("grain"), *agg_exprs)
    return hourly.unionByName(daily).unionByName(overall, allowMissingColumns=True)


def estimate_amount_quantiles(
    transactions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the min, max and approximate quantiles of amounts per currency and category.

    Each quantile is an observed amount with a relative rank error of at most ``rank_error``.
    """
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "amount", list(levels.values()), math.ceil(1 / rank_error)
    )
    return (
        transactions.filter(F.col("amount").isNotNull())
        .groupBy("currency", "merchant_category")
        .agg(
            F.count("*").alias("row_count"),
            F.min("amount").alias("min_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(levels)),
            F.max("amount").alias("max_amount"),
        )
    )


def calibrate_thresholds(
    transactions: DataFrame,
    alerts_per_10000: Sequence[int] = (500, 100, 50, 10),
    rule: Rule = STANDARD_RULE,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate the threshold that yields each target alert rate per 10,000 windows."""
    levels = [1 - target_rate / 10_000 for target_rate in alerts_per_10000]
    thresholds = F.percentile_approx("total_amount", levels, math.ceil(1 / rank_error))
    return (
        aggregate_windows(transactions, rule)
        .agg(F.count("*").alias("window_count"), thresholds.alias("found"))
        .select(
            "*",
            F.posexplode(F.lit(list(alerts_per_10000))).alias("at", "alerts_per_10000"),
        )
        .select(
            "alerts_per_10000", "window_count", F.get("found", "at").alias("threshold")
        )
    )


def find_heavy_hitters(
    transactions: DataFrame, min_fraction: float = 0.002
) -> DataFrame:
    """Find all accounts above ``min_fraction`` of the rows, and none below half that fraction.

    The frequent-items sketch has an error of at most ``3.5 * total_rows / num_counters`` in any
    row order. It is sized to keep that under a quarter of ``min_fraction`` of the rows.
    """
    num_counters = math.ceil(16 / min_fraction)
    k = math.ceil(2 / min_fraction)
    top_k = F.call_function("approx_top_k", "account_id", F.lit(k), F.lit(num_counters))
    return (
        transactions.filter(F.col("account_id").isNotNull())
        .agg(top_k.alias("found"), F.count("*").alias("total_rows"))
        .select(F.inline("found").alias("account_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_fraction * F.col("total_rows"))
    )


def sample_windows_for_audit(
    transactions: DataFrame, seed: int, draws: int = 20, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Take a random sample of windows, stratified by date and band (``alert``, ``near``, ``low``).

    Near windows total more than half the threshold. Selecting the lowest seeded hashes makes the
    sample deterministic across row orders and retries, and each task shuffles only its own
    lowest ``draws`` rows per stratum.
    """
    band = (
        F.when(rule.exceeded_by("total_amount"), "alert")
        .when(F.col("total_amount") > rule.threshold / 2, "near")
        .otherwise("low")
    )
    stratum_keys = ["event_date", "band"]
    windows = aggregate_windows(transactions, rule).withColumns(
        {"event_date": F.to_date("window_start"), "band": band}
    )
    window_spec = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), *WINDOW_KEYS), *WINDOW_KEYS
    )
    ranked_windows = windows.withColumn("draw_no", F.row_number().over(window_spec))
    stratum_sizes = windows.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        ranked_windows.filter(F.col("draw_no") <= draws)
        .join(stratum_sizes, stratum_keys)
        .select(*stratum_keys, "draw_no", "stratum_size", *WINDOW_KEYS, "total_amount")
    )
