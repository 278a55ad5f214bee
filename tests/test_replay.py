"""Tests that a replay delivers every row exactly once and in order."""

from itertools import pairwise
from unittest import mock

from tallywatch.functions.times import HOUR
from tallywatch.sources.topics import FolderLog
from tallywatch.streaming import replay
from tallywatch.streaming.sinks import for_each_batch
from tests.support import alert, make_alerts_df, at, rows


def collect_replay_batches(alerts, split_points, folder):
    """Replay the alerts and return the sorted detection times of each micro-batch."""
    batches = []

    def collect_batch(batch):
        batches.append(sorted(time for (time,) in rows(batch.rows, "detected_at")))

    runner = replay.Replay(alerts, "detected_at", split_points, f"{folder}/log")
    runner.run(
        lambda: for_each_batch(
            runner.log.stream(), collect_batch, f"{folder}/checkpoint"
        )
    )
    return batches


def test_batches_are_ordered_and_keep_equal_timestamps_together(spark, tmp_path):
    seconds = [i * 7 % 20 for i in range(90)]
    alerts = make_alerts_df(spark, (alert(*args) for args in enumerate(seconds)))
    batches = collect_replay_batches(
        alerts, replay.split_points_by_size(alerts, "detected_at", 3), tmp_path
    )
    assert len(batches) == 3
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(batches))
    assert [time for batch in batches for time in batch] == sorted(map(at, seconds))


def test_empty_periods_produce_no_batches(spark, tmp_path):
    alerts = make_alerts_df(spark, [alert(1, 0), alert(2, 3599), alert(3, 36_000)])
    splits = replay.split_points_by_period(alerts, "detected_at", HOUR)
    assert len(splits) == 1
    assert collect_replay_batches(alerts, splits, tmp_path) == [
        [at(0), at(3599)],
        [at(36_000)],
    ]


def test_input_above_task_row_limit_is_split_into_more_batches(spark):
    history = spark.range(100_000)
    assert len(replay.split_points_by_size(history, "id", 2)) == 1
    with mock.patch.object(replay, "_MOST_TASK_ROWS", 100):
        assert len(replay.split_points_by_size(history, "id", 2)) > 1


def test_log_byte_limit_splits_backlog_into_multiple_batches(spark, tmp_path):
    df, sizes = spark.range(90, numPartitions=3), []
    log = FolderLog(spark, f"{tmp_path}/log", df.schema, batch_bytes=1)
    log.append(df)
    query = for_each_batch(
        log.stream(), lambda b: sizes.append(b.rows.count()), f"{tmp_path}/job"
    )
    query.awaitTermination()
    assert sizes == [30, 30, 30]


def test_replay_preserves_session_shuffle_partitions(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    collect_replay_batches(make_alerts_df(spark, [alert(1, 0)]), [], tmp_path)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
