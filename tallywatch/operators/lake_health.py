"""Data lake health metrics: volume, data quality, ingestion lag and duplicate transactions."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.columns import any_of, sum_or_zero
from tallywatch.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    floor_to_multiple,
    to_micros,
)
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.running import SUM, with_running_aggregates
from tallywatch.schemas import HOME_CURRENCY, LAKE_TRANSACTION, MAX_ACCOUNT_LENGTH
from tallywatch.session import materialize

_LAG_PERCENTILES = {"median_lag": 50, "p95_lag": 95}


def volume_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``row_count`` and the unrounded ``amount_sum``."""
    return [F.count("*").alias("row_count"), sum_or_zero("amount").alias("amount_sum")]


def get_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest ingested version of each transaction, with its number of ``copies``.

    Ties go to the greatest values, so the result does not depend on row order. Rows with a null
    id cannot be deduplicated and are all retained.
    """
    order_cols = (
        "ingested_at",
        "event_time",
        "amount",
        "account_id",
        "currency",
        "merchant_category",
    )
    has_id = F.col("transaction_id").isNotNull()
    deduplicated_df = (
        transactions.filter(has_id)
        .groupBy("transaction_id")
        .agg(F.max(F.struct(*order_cols)).alias("latest"), F.count("*").alias("copies"))
        .select("transaction_id", "latest.*", "copies")
    )
    default_copies = F.lit(1).cast("bigint").alias("copies")
    null_id_df = transactions.filter(~has_id).select(
        *LAKE_TRANSACTION.names, default_copies
    )
    return null_id_df.unionByName(deduplicated_df)


def find_conflicting_ids(transactions: DataFrame) -> DataFrame:
    """Find transaction ids whose rows differ in account or amount, so are not true duplicates.

    Null values do not count as conflicts.
    """
    return (
        transactions.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("amount").alias("least_amount"),
            F.max("amount").alias("greatest_amount"),
            (~F.min("account_id").eqNullSafe(F.max("account_id"))).alias(
                "several_accounts"
            ),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(
            F.col("several_accounts")
            | (F.col("least_amount") < F.col("greatest_amount"))
        )
    )


def profile_data_quality(transactions: DataFrame) -> DataFrame:
    """Count rows per ingestion date with each data quality issue that affects detection."""
    dated_df = transactions.withColumn("ingest_date", F.to_date("ingested_at"))
    issue_conditions = {
        "null_ids": F.col("transaction_id").isNull(),
        "null_accounts": F.col("account_id").isNull(),
        "null_amounts": F.col("amount").isNull(),
        "null_times": F.col("event_time").isNull(),
        "long_accounts": F.length("account_id") > MAX_ACCOUNT_LENGTH,
        "negative_amounts": F.col("amount") < 0,
        "other_currency": ~F.col("currency").eqNullSafe(HOME_CURRENCY),
    }
    profile = dated_df.groupBy("ingest_date").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    new_id_counts = (
        dated_df.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("ingest_date").alias("ingest_date"))
        .groupBy("ingest_date")
        .agg(F.count("*").alias("new_ids"))
    )
    duplicate_count = (
        F.col("row_count") - F.col("null_ids") - F.coalesce("new_ids", F.lit(0))
    )
    return profile.join(new_id_counts, "ingest_date", "left").select(
        *profile.columns, duplicate_count.alias("repeated_ids")
    )


def compute_ingestion_lag(
    transactions: DataFrame, late_threshold: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute lag statistics in seconds per ingestion hour, including exact percentiles.

    To avoid sorting a whole hour, the first pass builds a histogram with one-second buckets and
    locates each percentile's bucket. The second pass processes only the rows in those buckets.
    """
    lag = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    lags = transactions.filter(F.col("event_time").isNotNull()).select(
        floor_time("ingested_at", HOUR).alias("hour_start"),
        floor_to_multiple(lag, to_micros(SECOND)).alias("second"),
        lag.alias("lag"),
    )
    histogram = materialize(
        lags.groupBy("hour_start", "second").agg(
            F.count("*").alias("rows"),
            F.max("lag").alias("max_lag"),
            F.count_if(F.col("lag") > to_micros(late_threshold)).alias("late_rows"),
            F.count_if(F.col("lag") < 0).alias("early_rows"),
        )
    )
    hourly_stats = histogram.groupBy("hour_start").agg(
        F.sum("rows").alias("row_count"),
        F.max("max_lag").alias("max_lag"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("early_rows").alias("early_rows"),
    )
    percentiles = _exact_percentiles(lags, histogram, hourly_stats, _LAG_PERCENTILES)
    return hourly_stats.join(percentiles, "hour_start").select(
        "hour_start",
        "row_count",
        *(
            (F.col(name) / to_micros(SECOND)).alias(name)
            for name in (*_LAG_PERCENTILES, "max_lag")
        ),
        "late_rows",
        "early_rows",
    )


def _exact_percentiles(
    lags: DataFrame,
    histogram: DataFrame,
    hourly_stats: DataFrame,
    percentiles: Mapping[str, int],
) -> DataFrame:
    def reaches_percentile(cumulative_count: Column, pct: int) -> Column:
        return cumulative_count * 100 >= F.col("row_count") * pct

    cumulative = with_running_aggregates(
        histogram.select(
            "hour_start", "second", "rows", F.col("rows").alias("through")
        ),
        ["hour_start"],
        ["second"],
        [floor_to_multiple(F.col("second"), to_micros(DAY))],
        {"through": SUM},
    ).withColumn("below", F.col("through") - F.col("rows"))
    contains_percentile = any_of(
        reaches_percentile(F.col("through"), pct)
        & ~reaches_percentile(F.col("below"), pct)
        for pct in percentiles.values()
    )
    target_buckets = (
        lookup_join(
            cumulative, hourly_stats.select("hour_start", "row_count"), ["hour_start"]
        )
        .filter(contains_percentile)
        .select("hour_start", "second", "below", "row_count")
    )

    window_spec = Window.partitionBy("hour_start", "second").orderBy("lag")
    return (
        lags.join(materialize(target_buckets), ["hour_start", "second"])
        .groupBy(*target_buckets.columns, "lag")
        .count()
        .withColumn("through", F.col("below") + F.sum("count").over(window_spec))
        .groupBy("hour_start")
        .agg(
            *(
                F.min(
                    F.when(reaches_percentile(F.col("through"), pct), F.col("lag"))
                ).alias(name)
                for name, pct in percentiles.items()
            )
        )
    )
