"""Replay historical data through a streaming job, to test a change or to rebuild an output.

The history is split into batches on an ordering column. The job starts for each batch and stops
after it, so its state never holds more than one batch adds, and every replay also verifies that
the job resumes from its checkpoint.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallywatch.functions.times import floor_time
from tallywatch.session import setting
from tallywatch.sources.literals import single_row_df
from tallywatch.sources.topics import FolderLog
from tallywatch.streaming.clocks import end_of_time, create_heartbeat
from tallywatch.streaming.sinks import Queries, await_all

# Each batch runs as one micro-batch. These bound its rows per task, and so per state store.
_MIN_ROWS_PER_TASK = 1_000
_MOST_TASK_ROWS = 1_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class Replay:
    """A table staged as a log under ``folder``, with no batches released yet.

    A new batch starts at each of the ascending ``split_points`` in ``order_col``.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_col: str,
        split_points: Sequence[Column],
        folder: str,
    ) -> None:
        self._spark = rows.sparkSession
        self.log = FolderLog(self._spark, folder, rows.schema)
        self.deliveries = len(split_points) + 1
        self.tasks = self._tasks_for(rows.count() // self.deliveries)

        boundaries = F.array(*split_points).cast(
            f"array<{rows.schema[order_col].dataType.simpleString()}>"
        )
        batch_index = F.size(
            F.filter(boundaries, lambda boundary: boundary <= F.col(order_col))
        )
        # Only shuffle a table with fewer files than tasks, which implies that it is small.
        has_enough_files = len(rows.inputFiles()) >= self.tasks
        self.log.stage(
            rows if has_enough_files else rows.repartition(self.tasks), batch_index
        )

    def run(
        self, start: Callable[[], Queries], other_replays: Sequence[Self] = ()
    ) -> None:
        """Release each batch, in lockstep with ``other_replays``, and run the job on it."""
        replays = [self, *other_replays]
        for batch_index in range(max(replay.deliveries for replay in replays)):
            for replay in replays:
                replay.log.release(batch_index)
            with max(replays, key=lambda replay: replay.tasks).sized_state():
                queries = start()
            await_all(queries)

    def sized_state(self) -> AbstractContextManager[None]:
        """Match the state partition count to the batch size for jobs started in this context.

        Unlike the partitions of a batch job, state partitions are never coalesced or split later.
        """
        return setting(self._spark, _SHUFFLE_PARTITIONS_KEY, str(self.tasks))

    def _tasks_for(self, rows_per_batch: int) -> int:
        cores = self._spark.sparkContext.defaultParallelism
        target_tasks = max(cores, math.ceil(rows_per_batch / _MOST_TASK_ROWS))
        return min(target_tasks, rows_per_batch // _MIN_ROWS_PER_TASK + 1)


def replay_topic(
    records: DataFrame, split_points: Sequence[Column], folder: str
) -> Replay:
    """Build a replay of topic records in arrival order, ending with a final heartbeat."""
    with_heartbeat = records.unionByName(
        create_heartbeat(records.sparkSession, end_of_time())
    )
    return Replay(with_heartbeat, "arrived_at", split_points, folder)


def replay_lake(
    transactions: DataFrame, split_points: Sequence[Column], folder: str
) -> Replay:
    """Build a replay of lake rows in event-time order, ending with a timestamp-only sentinel."""
    sentinel_df = single_row_df(
        transactions.sparkSession, end_of_time().alias("event_time")
    )
    with_sentinel = transactions.unionByName(sentinel_df, allowMissingColumns=True)
    return Replay(with_sentinel, "event_time", split_points, folder)


def split_points_by_size(
    rows: DataFrame, order_col: str, num_batches: int
) -> list[Column]:
    """Return split points for ``num_batches`` similarly sized batches, or more if too large."""
    spark = rows.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )
    is_timestamp = isinstance(rows.schema[order_col].dataType, TimestampType)
    fractions = [index / num_batches for index in range(1, num_batches + 1)]
    sort_key = F.unix_micros(order_col) if is_timestamp else F.col(order_col)
    row_count, quantiles = rows.agg(
        F.count("*"), F.percentile_approx(sort_key, fractions)
    ).first()
    if (
        min_batches := math.ceil(row_count / (num_tasks * _MOST_TASK_ROWS))
    ) > num_batches:
        return split_points_by_size(rows, order_col, min_batches)
    boundaries = (quantiles or [])[:-1]
    split_points = [F.lit(boundary) for boundary in sorted(set(boundaries))]
    return (
        [F.timestamp_micros(point) for point in split_points]
        if is_timestamp
        else split_points
    )


def split_points_by_period(
    rows: DataFrame, order_col: str, period: timedelta
) -> list[Column]:
    """Return split points that produce one batch per non-empty period."""
    period_starts = (
        rows.select(F.unix_micros(floor_time(order_col, period)))
        .dropna()
        .distinct()
        .collect()
    )
    return [F.timestamp_micros(F.lit(start)) for (start,) in sorted(period_starts)[1:]]
