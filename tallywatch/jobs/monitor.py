"""End-to-end pipeline under a single root folder: publisher, detector, lake loader and report."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.money import round_money
from tallywatch.functions.times import EPOCH, MICROSECOND
from tallywatch.jobs.load_cycle import run_load_cycle
from tallywatch.jobs.publishing import build_payment_records
from tallywatch.operators.bounds import latest, pack_key_ranges
from tallywatch.operators.dashboard import hour_start
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.schemas import ACCOUNT_VOLUME_TYPE
from tallywatch.session import materialize_sorted
from tallywatch.sources.lake import Lake
from tallywatch.sources.topics import BATCH_RECORDS, FolderTopic
from tallywatch.streaming.clocks import create_heartbeat
from tallywatch.streaming.detector import Detector, DetectorOutputs
from tallywatch.streaming.sinks import await_all

# Detector files are written atomically, so no wait is needed. Negative to allow for storage clock skew.
_NO_SETTLE_TIME = -timedelta(days=1)


class Monitor:
    """Monitoring pipeline that stores its topic, tables and checkpoints under ``home``."""

    def __init__(
        self, spark: SparkSession, home: str, rule: Rule = STANDARD_RULE
    ) -> None:
        self.topic = FolderTopic(spark, f"{home}/topic")
        self.outputs = DetectorOutputs.under(spark, home)
        self.lake = Lake(spark, f"{home}/lake")
        self._detector = Detector(self.outputs, f"{home}/checkpoints/detector", rule)

    def process(
        self, requests: DataFrame, load_name: str, batch_rows: int = BATCH_RECORDS
    ) -> None:
        """Process a load of payment requests end to end into the alert table and the lake.

        Requests are processed in time order, in window-aligned batches of at most ``batch_rows``
        rows, or a single window if it is larger. Each batch closes its windows, so detector state
        stays small and the next load must start after this one. Rerunning with the same
        ``load_name`` resumes the load without reprocessing completed batches.
        """
        watermark = latest(self.topic.read_last(), "arrived_at")
        if self.topic.holds(load_name):
            self._work_through_topic()
            requests = requests.filter(F.col("created_at") >= F.lit(watermark))
        batch_ranges = self._periods(requests, batch_rows)
        if batch_ranges and watermark and batch_ranges[0][0] < watermark:
            raise ValueError(
                f"load {load_name} starts in a window closed by {watermark}"
            )
        if len(batch_ranges) > 1:
            requests = materialize_sorted(requests, "created_at", "request_id")
        for start, end in batch_ranges:
            batch = requests.filter(
                F.col("created_at").between(start, end - MICROSECOND)
            )
            records = build_payment_records(batch).unionByName(
                create_heartbeat(batch.sparkSession, F.lit(end))
            )
            self.topic.append(
                records, None if self.topic.holds(load_name) else load_name
            )
            self._work_through_topic()

    def report(self) -> DataFrame:
        """Return spending, total alerts and latest-alert-hour metrics for each account in the lake."""
        alerts = self.outputs.alerts.read()
        is_current = F.col("detected_at") >= F.lit(
            hour_start(latest(alerts, "detected_at"))
        )
        transactions = self.lake.read().select("account_id", "amount", "ingested_at")
        return (
            transactions.unionByName(alerts, allowMissingColumns=True)
            .groupBy("account_id")
            .agg(
                F.count("ingested_at").alias("lake_rows"),
                round_money(F.sum("amount")).alias("lake_amount"),
                F.count("detected_at").alias("alert_count"),
                F.count_if(is_current).alias("current_alerts"),
                sum_or_zero(F.when(is_current, F.col("total_amount")))
                .cast(ACCOUNT_VOLUME_TYPE)
                .alias("at_risk_volume"),
            )
            .filter(F.col("lake_rows") > 0)
        )

    def _work_through_topic(self) -> None:
        await_all(self._detector.start(self.topic.stream()))
        landing = self.outputs.landing
        if not landing.listing().isEmpty():
            run_load_cycle(
                landing,
                self.lake,
                settle_time=_NO_SETTLE_TIME,
                archive_after=_NO_SETTLE_TIME,
            )

    def _periods(
        self, requests: DataFrame, batch_rows: int
    ) -> list[tuple[datetime, datetime]]:
        """Return the ``[start, end)`` time range of each batch."""
        rule = self._detector.rule
        window_counts = requests.groupBy(
            F.unix_micros(rule.window_start(F.col("created_at")))
        ).count()
        return [
            (EPOCH + first * MICROSECOND, EPOCH + last * MICROSECOND + rule.window)
            for first, last in pack_key_ranges(window_counts, batch_rows)
        ]
