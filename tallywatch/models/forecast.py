"""Hourly transaction volume forecasting."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.times import HOUR, floor_time
from tallywatch.operators.bounds import earliest
from tallywatch.sources.literals import hours_between


def forecast_hourly_volume(transactions: DataFrame, day: date) -> DataFrame:
    """Return the actual and forecast number of ingested rows for each UTC hour of ``day``.

    The forecast is the median of the same hour on earlier days, counting hours without data as 0.
    Unlike the mean, the median is robust to a stalled feed and the catch-up spike that follows.
    """
    midnight = datetime.combine(day, time(), UTC)
    start = min(earliest(transactions, "ingested_at") or midnight, midnight)
    calendar = hours_between(
        transactions.sparkSession, F.lit(start), F.lit(midnight + 23 * HOUR)
    )
    row_counts = transactions.groupBy(
        floor_time("ingested_at", HOUR).alias("hour_start")
    ).count()

    is_history = F.col("hour_start") < F.lit(midnight)
    historical_median = F.median(F.when(is_history, F.coalesce("count", F.lit(0))))
    return (
        calendar.join(row_counts, "hour_start", "left")
        .groupBy(F.hour("hour_start").alias("hour_of_day"))
        .agg(
            F.max("hour_start").alias("hour_start"),
            sum_or_zero(F.when(~is_history, F.col("count"))).alias("actual_rows"),
            F.coalesce(historical_median, F.lit(0.0)).alias("forecast_rows"),
        )
        .drop("hour_of_day")
    )
