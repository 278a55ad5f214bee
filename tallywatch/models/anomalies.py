"""Unsupervised anomaly detection for account windows.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): each feature of
a window is binned, and rarer bins contribute more surprisal, measured in bits. Fitting takes one
aggregation, and each score can be explained by its largest term.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.columns import magnitude_bucket
from tallywatch.functions.money import round_money
from tallywatch.operators.detection import WINDOW_KEYS, assign_windows
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.running import with_rank
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.session import materialize


def score_anomalies(transactions: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Return each window with ``anomaly_score``, ``anomaly_rank`` and ``most_unusual`` feature."""
    windows = materialize(_build_window_features(transactions, rule))
    # Bins are logarithmic or hourly, so there are at most a few thousand regardless of the data.
    bins = {
        "total": magnitude_bucket("total_amount", 1),
        "count": magnitude_bucket("transaction_count", 2),
        "category_mix": magnitude_bucket("category_count", 2),
        "rare_category": magnitude_bucket("rarest_category_rows", 0.5),
        "time_of_day": F.hour("window_start").cast("bigint"),
    }
    surprisal = _surprisal_by_feature(windows, bins)
    terms = (
        F.struct(surprisal[name].alias("bits"), F.lit(name).alias("name"))
        for name in bins
    )
    scored = windows.withColumns(
        {
            "most_unusual": F.greatest(*terms)["name"],
            "anomaly_score": sum(surprisal.values()),
        }
    )
    return with_rank(
        scored.drop("rarest_category_rows"), "anomaly_score", "anomaly_rank"
    )


def _build_window_features(transactions: DataFrame, rule: Rule) -> DataFrame:
    payments = assign_windows(transactions, rule).withColumn(
        "category", F.xxhash64(F.col("merchant_category").isNull(), "merchant_category")
    )
    category_counts = payments.groupBy("category").agg(
        F.count("*").alias("category_rows")
    )
    window_category_totals = payments.groupBy(*WINDOW_KEYS, "category").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("rows")
    )
    return (
        lookup_join(window_category_totals, category_counts, ["category"])
        .groupBy(*WINDOW_KEYS)
        .agg(
            round_money(F.sum("amount")).alias("total_amount"),
            F.sum("rows").cast("int").alias("transaction_count"),
            F.count("*").cast("int").alias("category_count"),
            F.min("category_rows").alias("rarest_category_rows"),
        )
    )


def _surprisal_by_feature(
    windows: DataFrame, bins: dict[str, Column]
) -> dict[str, Column]:
    """Return a column per feature with the surprisal of the window's bin, in bits."""
    bin_map = F.create_map(
        *(part for name, bin_ in bins.items() for part in (F.lit(name), bin_))
    )
    histogram = (
        windows.select(F.explode(bin_map)).groupBy("key", "value").count().collect()
    )
    window_count = sum(count for _, _, count in histogram) / len(bins)

    def compute_surprisal(feature: str) -> Column:
        bits = {
            bin_: math.log2(window_count / n)
            for name, bin_, n in histogram
            if name == feature
        }
        lookup = F.map_from_arrays(
            F.lit(list(bits)).cast("array<bigint>"),
            F.lit(list(bits.values())).cast("array<double>"),
        )
        return lookup[bins[feature]]

    return {feature: compute_surprisal(feature) for feature in bins}
