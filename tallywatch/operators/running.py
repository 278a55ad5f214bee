"""Running totals, ranks and sliding windows that avoid processing a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.columns import ColumnOrName, magnitude_bucket
from tallywatch.functions.times import SECOND, floor_to_multiple, to_micros
from tallywatch.operators.joins import lookup_join, disable_broadcast
from tallywatch.session import materialize

# Values in the same ranking bucket are within about four percent of each other.
_RANK_SLICES_PER_DOUBLING = 16

_FORWARDS, _BACKWARDS = 1, -1


@dataclass(frozen=True)
class Aggregator:
    """An aggregate with mergeable partial results. Both functions must ignore nulls."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MIN = Aggregator(F.min, F.least)
MAX = Aggregator(F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    buckets: Sequence[Column],
    folds: Mapping[str, Aggregator],
) -> DataFrame:
    """Replace each column in ``folds`` with its running aggregate within the group.

    The first expression in ``buckets`` splits a group into a bounded number of buckets, and each
    later one subdivides them. Each must be non-decreasing along ``order_by`` within its parent.
    Leaf buckets are aggregated independently; only one summary row per bucket is combined with
    its siblings to compute the prefix aggregate. The number of summary rows grows with the number
    of groups. Keys and bucket values must not be null.
    """
    levels = {f"_slice{depth}": bucket for depth, bucket in enumerate(buckets)}
    bucketed = df.withColumns(levels)

    def scan(
        level_df: DataFrame, group_keys: list[str], window: WindowSpec
    ) -> DataFrame:
        """Aggregate over ``window`` and merge in the aggregate of all preceding buckets."""
        local = {name: agg.aggregate(name).over(window) for name, agg in folds.items()}
        if len(group_keys) == len(keys):
            return level_df.withColumns(local)
        *parent_keys, level = group_keys
        parent_window = Window.partitionBy(*parent_keys).orderBy(level)
        preceding = parent_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix = (
            scan(
                level_df.groupBy(*group_keys).agg(*_aggregate_columns(folds)),
                parent_keys,
                preceding,
            )
            .dropna(how="all", subset=list(folds))
            .withColumnsRenamed({name: f"_{name}" for name in folds})
        )
        if keys:
            prefix = disable_broadcast(prefix)
        merged = {
            name: agg.combine(F.col(f"_{name}"), local[name])
            for name, agg in folds.items()
        }
        return (
            level_df.join(prefix, group_keys, "left")
            .withColumns(merged)
            .select(*level_df.columns)
        )

    leaf_keys = [*keys, *levels]
    return scan(
        bucketed, leaf_keys, Window.partitionBy(*leaf_keys).orderBy(*order_by)
    ).drop(*levels)


def with_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add the descending rank by non-null ``value_col``: one plus the count of larger values.

    Only the bucket counts of a logarithmic histogram, a few hundred rows, go to a single task.
    """
    counts = df.groupBy(value_col).agg(
        F.count("*").alias("ties"), F.count("*").alias("not_below")
    )
    bucket = -magnitude_bucket(value_col, _RANK_SLICES_PER_DOUBLING)
    ranks = with_running_aggregates(
        counts, [], [F.desc(value_col)], [bucket], {"not_below": SUM}
    ).select(value_col, (F.col("not_below") - F.col("ties") + 1).alias(rank_col))
    return lookup_join(df, ranks, [value_col], "left").select(*df.columns, rank_col)


def aggregate_time_ranges(
    events: DataFrame,
    query_times: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    start: timedelta,
    length: timedelta,
    folds: Mapping[str, Aggregator],
) -> DataFrame:
    """Aggregate each key's events over a sliding window for each distinct query time ``t``.

    The window is the half-open interval ``[t + start, t + start + length)``. Aggregates are null
    for windows with no events.

    A range join would pair every query time with every nearby event. Instead, time is split into
    blocks of the window length, so each window is a suffix of one block plus a prefix of the next.
    One backward and one forward scan per block cover all query times, with work linear in the
    input and without the rounding error of subtracting running sums.
    """
    queries = query_times.select(*keys, time_col, F.lit(True).alias("_asked"))
    timeline = materialize(
        events.select(*keys, time_col, *folds)
        .unionByName(queries, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.max("_asked").alias("_asked"), *_aggregate_columns(folds))
    )

    ts = F.unix_micros(time_col)
    event_block = floor_to_multiple(ts, to_micros(length))
    positions = F.array(
        _scan_position(event_block, _BACKWARDS, ts),
        _scan_position(event_block, _FORWARDS, ts),
    )

    lower = ts + to_micros(start)
    upper = ts + (to_micros(start + length) - 1)
    block = floor_to_multiple(lower, to_micros(length))
    suffix = _scan_position(block, _BACKWARDS, lower)
    prefix = _scan_position(block + to_micros(length), _FORWARDS, upper)

    scan_rows = timeline.select(*keys, *folds, F.inline(positions)).unionByName(
        timeline.filter("_asked").select(
            *keys, time_col, F.inline(F.array(suffix, prefix))
        ),
        allowMissingColumns=True,
    )
    bucket = floor_to_multiple(F.col("_position"), to_micros(SECOND))
    scanned = with_running_aggregates(
        scan_rows, [*keys, "_block", "_direction"], ["_position"], [bucket], folds
    )
    return (
        scanned.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(*_aggregate_columns(folds))
    )


def _scan_position(block: Column, direction: int, time_micros: Column) -> Column:
    """Return a timestamp's sort position in the forward or backward scan of a block."""
    position = (time_micros * direction).alias("_position")
    return F.struct(
        block.alias("_block"), F.lit(direction).alias("_direction"), position
    )


def _aggregate_columns(folds: Mapping[str, Aggregator]) -> list[Column]:
    return [agg.aggregate(name).alias(name) for name, agg in folds.items()]
