"""Per-account baseline payment amounts, computed by iterative sigma clipping.

Each pass removes amounts more than a given number of standard deviations from the current mean.
The retained amounts always form a range, so an account's rows never need to be collected: each
pass narrows the ranges that still contain outliers with one distributed aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.session import materialize

# Retain amounts exactly at the clipping limit regardless of floating-point rounding.
_ROUNDING_TOLERANCE = 1 + 1e-9


def compute_clipped_baselines(
    transactions: DataFrame, num_stddevs: float = 2.5, max_passes: int = 10
) -> DataFrame:
    """Compute the sigma-clipped mean and upper limit of each account's positive amounts.

    ``rounds`` counts the passes that removed at least one outlier.
    """

    def is_inlier(col_name: str) -> Column:
        distance = F.abs(F.col(col_name) - F.col("origin") - F.col("offset"))
        return distance <= num_stddevs * _ROUNDING_TOLERANCE * F.col("spread")

    amounts = transactions.filter(
        F.col("account_id").isNotNull() & (F.col("amount") > 0)
    ).select("account_id", "amount")
    accounts = amounts.groupBy("account_id").agg(
        F.count("*").alias("all_count"),
        F.min("amount").alias("lowest"),
        F.lit(0).alias("passes"),
    )
    stats = materialize(
        _compute_account_stats(amounts.join(materialize(accounts), "account_id"))
    )
    converged = (F.col("lowest") == F.col("highest")) | (
        is_inlier("lowest") & is_inlier("highest")
    )
    is_retained = F.col("amount").between(
        F.col("lowest"), F.col("highest")
    ) & is_inlier("amount")
    converged_stats = stats.limit(0)
    for _ in range(max_passes):
        active = stats.filter(~converged).withColumn("passes", F.col("passes") + 1)
        if active.isEmpty():
            break
        converged_stats = converged_stats.union(stats.filter(converged))
        stats = materialize(
            _compute_account_stats(
                amounts.join(active, "account_id").filter(is_retained)
            )
        )

    mean = F.col("origin") + F.col("offset")
    return converged_stats.union(stats).select(
        "account_id",
        "kept_count",
        (F.col("all_count") - F.col("kept_count")).alias("removed_count"),
        F.col("passes").alias("rounds"),
        mean.alias("baseline_mean"),
        (mean + num_stddevs * F.col("spread")).alias("upper_limit"),
    )


def _compute_account_stats(amounts: DataFrame) -> DataFrame:
    """Compute each account's range, standard deviation and mean (``origin`` plus ``offset``).

    Shifting by the last known minimum keeps rounding errors small relative to the deviation.
    """
    shifted_amount = F.col("amount") - F.col("lowest")
    origin = F.col("lowest").alias("origin")
    return amounts.groupBy("account_id", "all_count", "passes", origin).agg(
        F.count("*").alias("kept_count"),
        F.avg(shifted_amount).alias("offset"),
        F.stddev_pop(shifted_amount).alias("spread"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )
