"""Test the remaining streaming jobs, with batch boundaries chosen to exercise their state."""

from decimal import Decimal
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallywatch import schemas
from tallywatch.operators.messages import decode_records, get_valid_transactions
from tallywatch.sources.tables import FolderTable
from tallywatch.sources.topics import FolderLog, FolderTopic
from tallywatch.streaming.clocks import end_of_time, create_heartbeat
from tallywatch.streaming.cooldown import (
    NOTIFICATION_LOG_SCHEMA,
    summarize_notifications,
    start_cooldown,
)
from tallywatch.streaming.early_alerts import EARLY_ALERT_SCHEMA, start_early_alerts
from tallywatch.streaming.follow_up import FOLLOW_UP_SCHEMA, start_follow_up
from tallywatch.streaming.live_dashboard import LiveDashboard
from tallywatch.streaming.probes import PROBED_SPEND_SCHEMA, ProbeDetector
from tallywatch.streaming.sinks import MicroBatch, start_parquet_sink
from tests.crashes import inject_crash
from tests.support import (
    alert,
    make_alerts_df,
    at,
    make_lake_df,
    lake_row,
    message,
    record,
    make_records_df,
    rows,
)

SECONDS_PER_DAY = 86_400


class StreamingJobHarness:
    """Run one streaming job against a test topic, restarting it for each input batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.topic = FolderTopic(spark, f"{folder}/topic")
        self.stream = self.topic.stream()
        self.decoded = decode_records(self.stream)
        self.checkpoint = f"{folder}/checkpoint"
        self.offsets = count()

    def into_parquet(self, stream_df):
        self.output = FolderTable(self.spark, f"{self.folder}/output", stream_df.schema)
        self.start = partial(
            start_parquet_sink, stream_df, self.output.path, self.checkpoint
        )

    def into_table(self, start_query, schema, *stream_dfs):
        self.output = FolderTable(self.spark, f"{self.folder}/output", schema)
        self.start = partial(start_query, *stream_dfs, self.output, self.checkpoint)

    def run(self):
        self.query = self.start()
        self.query.awaitTermination()
        return sorted(rows(self.output.read()))

    def deliver(self, *timed_payloads):
        records = [
            record(next(self.offsets), *timed_payload)
            for timed_payload in timed_payloads
        ]
        self.topic.append(make_records_df(self.spark, records))
        return self.run()

    def finish(self):
        self.topic.append(create_heartbeat(self.spark, end_of_time()))
        return self.run()


@pytest.fixture
def bench(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def create_timestamped_message(amount, seconds, account="A"):
    return message(amount, account, timestamp=at(seconds).isoformat())


def test_early_alert_fires_immediately_and_only_once(bench):
    bench.into_table(
        start_early_alerts, EARLY_ALERT_SCHEMA, get_valid_transactions(bench.decoded)
    )
    expected = [("A", at(0), at(0), "tips", 11000.0, 3)]
    assert bench.deliver((0, message(7000)), (0, message(-1000))) == []
    assert (
        bench.deliver((0, message(5000, transaction_id="tips")), (1, message(-9000)))
        == expected
    )
    assert bench.deliver((2, "{bad")) == expected
    assert bench.deliver((3, message(20000)), (60, message(10000))) == expected


def test_ten_minute_probe_lookback_includes_start_and_excludes_spend_time(bench):
    bench.into_table(
        ProbeDetector().start,
        PROBED_SPEND_SCHEMA,
        get_valid_transactions(bench.decoded),
    )
    bench.deliver(
        (-0.000001, message(1)), (0, message(5)), (1, message(0)), (2, message(5.01))
    )
    bench.deliver((3, message(0.01)), (3, message(0.01)), (600, message(1)))
    assert bench.deliver((600, message(1000)), (600, message(1000, "B"))) == [
        (0, 7, "A", at(600), 1000.0, 3, at(0))
    ]


@pytest.fixture
def alert_log(spark, tmp_path):
    return FolderLog(spark, f"{tmp_path}/alerts", schemas.STORED_ALERT)


def test_cooldown_survives_restarts_and_is_not_extended(spark, bench, alert_log):
    bench.into_table(start_cooldown, NOTIFICATION_LOG_SCHEMA, alert_log.stream())
    for batch in [[(2, 0), (1, 0)], [(3, 599.999999)], [(4, 600)]]:
        alert_log.append(
            make_alerts_df(spark, [alert(*alert_args) for alert_args in batch])
        )
        bench.run()
    assert sorted(rows(bench.output.read().filter("is_new"), "id")) == [(1,), (4,)]
    assert sorted(rows(summarize_notifications(bench.output.read()))) == [
        (1, "A", at(0), 2, Decimal(24000)),
        (4, "A", at(600), 0, Decimal(0)),
    ]


def test_continuous_alerts_notify_once_per_cooldown(spark, bench, alert_log):
    bench.into_table(start_cooldown, NOTIFICATION_LOG_SCHEMA, alert_log.stream())
    alert_log.append(
        make_alerts_df(
            spark, [alert(alert_id, 70 * alert_id) for alert_id in range(500)]
        )
    )
    assert [row[0] for row in bench.run()] == list(range(0, 500, 9))


@pytest.mark.parametrize("alerts_first", [True, False])
def test_follow_up_is_independent_of_stream_arrival_order(
    spark, bench, alert_log, alerts_first
):
    payment_log = FolderLog(spark, f"{bench.folder}/paid", schemas.LAKE_TRANSACTION)
    bench.into_table(
        start_follow_up, FOLLOW_UP_SCHEMA, alert_log.stream(), payment_log.stream()
    )
    alert_batches = [
        (alert_log, make_alerts_df(spark, [alert(alert_id, 0)])) for alert_id in (1, 2)
    ]
    payment_batches = [
        (
            payment_log,
            make_lake_df(
                spark, [lake_row(1, 0), lake_row(None, 0.000001), lake_row(20, 600)]
            ),
        ),
        (
            payment_log,
            make_lake_df(spark, [lake_row(300, 600), lake_row(4000, 600.000001)]),
        ),
    ]
    for log, batch_df in (
        alert_batches + payment_batches
        if alerts_first
        else payment_batches + alert_batches
    ):
        log.append(batch_df)
        actual = bench.run()
    assert actual == [(alert_id, "A", at(0), 3, 320.0, at(600)) for alert_id in (1, 2)]


def test_follow_up_persists_watermark_advanced_by_non_payment_row(
    spark, bench, alert_log
):
    payment_log = FolderLog(spark, f"{bench.folder}/paid", schemas.LAKE_TRANSACTION)
    bench.into_table(
        start_follow_up, FOLLOW_UP_SCHEMA, alert_log.stream(), payment_log.stream()
    )
    payment_log.append(
        make_lake_df(spark, [lake_row(5, 1), lake_row(None, 601, account=None)])
    )
    assert bench.run() == []
    alert_log.append(make_alerts_df(spark, [alert(1, 0)]))
    assert bench.run() == [(1, "A", at(0), 1, 5.0, at(1))]


def test_follow_up_writes_each_payment_once_while_awaiting_alerts(
    spark, bench, alert_log
):
    payment_log = FolderLog(spark, f"{bench.folder}/paid", schemas.LAKE_TRANSACTION)
    bench.into_table(
        start_follow_up, FOLLOW_UP_SCHEMA, alert_log.stream(), payment_log.stream()
    )
    for hour in range(3):
        payment_log.append(
            make_lake_df(spark, [lake_row(1, 3600 * hour + n) for n in range(100)])
        )
        bench.run()
        assert spark.read.parquet(f"{bench.checkpoint}/paid").count() == 100 * (
            hour + 1
        )
    alert_log.append(make_alerts_df(spark, [alert(1, 0)]))
    with inject_crash(bench.output, "append"), pytest.raises(StreamingQueryException):
        bench.run()
    assert bench.run() == [(1, "A", at(0), 99, 99.0, at(99))]


def test_live_dashboard_merges_late_alerts_and_ignores_replayed_batch(spark, tmp_path):
    dashboard = LiveDashboard(spark, str(tmp_path))
    dashboard.add(
        MicroBatch(make_alerts_df(spark, [alert(1, 50), alert(2, 3600)]), 0, "first")
    )
    unaffected_files = set(tmp_path.glob("date=2026-02-21/hour=11/*"))
    for _ in range(2):
        dashboard.add(MicroBatch(make_alerts_df(spark, [alert(3, 10)]), 1, "second"))
    assert sorted(rows(dashboard.read())) == [
        (at(0), "A", 2, Decimal(24000), 4, at(50)),
        (at(3600), "A", 1, Decimal(12000), 2, at(3600)),
    ]
    assert (
        unaffected_files
        and set(tmp_path.glob("date=2026-02-21/hour=11/*")) == unaffected_files
    )
