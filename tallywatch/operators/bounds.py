"""Column bounds collected to the driver so that downstream filters can prune files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import EPOCH, MICROSECOND, time_value


def time_range(df: DataFrame, time_col: str) -> tuple[datetime | None, datetime | None]:
    """Return the min and max of a timestamp column, or ``(None, None)`` for empty input."""
    bounds = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    min_ts, max_ts = (
        None if micros is None else EPOCH + micros * MICROSECOND for micros in bounds
    )
    return min_ts, max_ts


def earliest(df: DataFrame, time_col: str) -> datetime | None:
    """Return the earliest value of a timestamp column."""
    return time_range(df, time_col)[0]


def latest(df: DataFrame, time_col: str) -> datetime | None:
    """Return the latest value of a timestamp column."""
    return time_range(df, time_col)[1]


def pack_key_ranges(counts: DataFrame, limit: int) -> list[tuple]:
    """Pack consecutive keys into ``(first, last)`` ranges whose counts sum to at most ``limit``.

    ``counts`` has one row per calendar period, with its key and count. A key whose count alone
    exceeds the limit gets its own range.
    """
    ranges, range_total = [], 0
    for key, count in sorted(counts.collect()):
        if ranges and range_total + count <= limit:
            ranges[-1], range_total = (ranges[-1][0], key), range_total + count
        else:
            ranges.append((key, key))
            range_total = count
    return ranges


def filter_loaded_before(lake_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return the lake rows ingested before the earliest topic record arrived."""
    return lake_df.filter(
        F.col("ingested_at") < time_value(earliest(records, "arrived_at"))
    )
