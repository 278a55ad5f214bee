"""Core alert detection: aggregate by account and window, then keep totals above the threshold."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.money import round_money
from tallywatch.functions.times import to_interval_string
from tallywatch.rule import STANDARD_RULE, Rule

WINDOW_KEYS = ("account_id", "window_start")


def assign_windows(transactions: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Add ``window_start`` to each transaction based on its event time.

    Rows with a null account id or event time are dropped, and null amounts default to 0.
    """
    return transactions.filter(
        F.col("account_id").isNotNull() & F.col("event_time").isNotNull()
    ).withColumns(
        {
            "amount": F.coalesce("amount", F.lit(0.0)),
            "window_start": rule.window_start("event_time"),
        }
    )


def window_aggregates() -> list[Column]:
    """Return the aggregate expressions for a window's ``total_amount`` and ``transaction_count``.

    Amounts are summed first and rounded once. Refunds are netted, duplicates are included, and
    currency is ignored.
    """
    return [
        round_money(F.sum("amount")).alias("total_amount"),
        F.count("amount").cast("int").alias("transaction_count"),
    ]


def aggregate_windows(
    transactions: DataFrame,
    rule: Rule = STANDARD_RULE,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to one row per account and non-empty window, including any ``extra_aggs``."""
    return (
        assign_windows(transactions, rule)
        .groupBy(*WINDOW_KEYS)
        .agg(
            (F.col("window_start") + rule.window).alias("window_end"),
            *window_aggregates(),
            *extra_aggs
        )
    )


def aggregate_streaming_windows(
    payments: DataFrame,
    time_col: str,
    rule: Rule = STANDARD_RULE,
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate a stream, emitting each window once when the ``time_col`` watermark passes it.

    Streaming version of ``aggregate_windows``. Set ``slide`` for overlapping sliding windows.
    """
    window = F.window(
        time_col,
        to_interval_string(rule.window),
        to_interval_string(slide or rule.window),
    )
    return (
        payments.groupBy("account_id", window)
        .agg(*window_aggregates())
        .select(
            "account_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_amount",
            "transaction_count",
        )
    )


def filter_over_threshold(totals: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Return the windows whose total exceeds the rule's threshold."""
    return totals.filter(rule.exceeded_by("total_amount"))


def to_alerts(
    totals: DataFrame, rule: Rule = STANDARD_RULE, detected_at: Column | None = None
) -> DataFrame:
    """Create an alert per window above the threshold; ``detected_at`` defaults to its end."""
    return filter_over_threshold(totals, rule).select(
        "account_id",
        "total_amount",
        "transaction_count",
        "window_start",
        "window_end",
        (F.col("window_end") if detected_at is None else detected_at).alias(
            "detected_at"
        ),
    )


def detect(transactions: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Detect alerts in a batch of transactions using event-time windows."""
    return to_alerts(aggregate_windows(transactions, rule), rule)
