"""Service-level metrics for alert detection latency and review turnaround."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.times import HOUR, MINUTE, SECOND, floor_time, to_micros
from tallywatch.operators.labels import get_alert_labels
from tallywatch.schemas import OVERALL_VOLUME_TYPE


def summarize_detection_delays(
    alerts: DataFrame, allowed_delay: timedelta = MINUTE
) -> DataFrame:
    """Summarize the delay from window end to detection, in seconds, per detection date.

    ``shifted_alerts`` counts alerts whose delay moved them to a different hour on the dashboard.
    """
    delay = _elapsed("window_end", "detected_at", SECOND)
    is_shifted = floor_time("detected_at", HOUR) != floor_time("window_end", HOUR)
    return alerts.groupBy(_alert_date()).agg(
        F.count("*").alias("alert_count"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
        F.count_if(delay > allowed_delay / SECOND).alias("slow_alerts"),
        F.count_if(is_shifted).alias("shifted_alerts"),
    )


def summarize_review_backlog(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize review outcomes, open alerts and time to first review per detection date.

    An alert is open until a review confirms or clears it; escalation does not close it.
    """
    first_reviews = reviews.groupBy(F.col("alert_id").alias("id")).agg(
        F.min("reviewed_at").alias("first_reviewed_at")
    )
    is_open = F.col("label").isNull()
    open_volume = sum_or_zero(F.when(is_open, F.col("total_amount")))
    return (
        alerts.join(first_reviews, "id", "left")
        .join(get_alert_labels(reviews), "id", "left")
        .groupBy(_alert_date())
        .agg(
            F.count_if(F.col("label")).alias("confirmed_alerts"),
            F.count_if(~F.col("label")).alias("cleared_alerts"),
            F.count_if(is_open).alias("open_alerts"),
            F.count_if(F.col("first_reviewed_at").isNull()).alias("unseen_alerts"),
            open_volume.cast(OVERALL_VOLUME_TYPE).alias("open_volume"),
            F.avg(_elapsed("detected_at", "first_reviewed_at", HOUR)).alias(
                "mean_hours_to_review"
            ),
        )
    )


def _alert_date() -> Column:
    return F.to_date("detected_at").alias("alert_date")


def _elapsed(start_col: str, end_col: str, unit: timedelta) -> Column:
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / to_micros(unit)
