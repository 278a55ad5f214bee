"""The main job: read the topic, alert on windows over the threshold and land the transactions."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from threading import Lock
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import DoubleType, LongType, StringType

from tallywatch import schemas
from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.times import EPOCH
from tallywatch.jobs.alert_loading import AlertStore
from tallywatch.operators.alert_checks import (
    accepted_alerts,
    refusal_reason,
    refused_alerts,
)
from tallywatch.operators.detection import to_alerts
from tallywatch.operators.messages import (
    decode_records,
    is_valid_record,
    is_rejected,
    rejected_records,
)
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.sources.alert_table import AlertTable
from tallywatch.sources.landing import LandingFolder
from tallywatch.sources.literals import single_row_df, typed_values
from tallywatch.sources.tables import FolderTable
from tallywatch.streaming.clocks import is_heartbeat
from tallywatch.streaming.sinks import MicroBatch, for_each_batch
from tallywatch.streaming.windows import arrival_totals

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.05
_ALERTS_FIRED_LOG_FORMAT = (
    "%(alerts_fired)d alerts fired for %(alert_volume).2f in all,"
    " the largest for %(largest_alert).2f"
)

# Both detector queries write to one reports table, which does not support concurrent writers.
_REPORT_LOCK = Lock()

BATCH_REPORT_SCHEMA = schemas.table(
    stage=StringType(),
    batch_no=LongType(),
    records_read=LongType(),
    good_records=LongType(),
    rejected_records=LongType(),
    alerts_fired=LongType(),
    alert_volume=DoubleType(),
    largest_alert=DoubleType(),
)


@dataclass(frozen=True)
class DetectorOutputs:
    """The detector's output sinks.

    ``rejects`` receives invalid records, ``refused`` the alerts that violate the store's
    constraints, and ``reports`` one row of metrics per micro-batch.
    """

    alerts: AlertStore
    landing: LandingFolder
    rejects: FolderTable
    refused: FolderTable
    reports: FolderTable

    @classmethod
    def under(cls, spark: SparkSession, base_path: str) -> Self:
        """Configure each output as a subdirectory of ``base_path``."""
        return cls(
            alerts=AlertTable(spark, f"{base_path}/alerts"),
            landing=LandingFolder(spark, f"{base_path}/landing"),
            rejects=FolderTable(spark, f"{base_path}/rejects", schemas.REJECTED_RECORD),
            refused=FolderTable(spark, f"{base_path}/refused", schemas.REFUSED_ALERT),
            reports=FolderTable(
                spark, f"{base_path}/reports", BATCH_REPORT_SCHEMA, resize=False
            ),
        )


class DetectorQueries(NamedTuple):
    """The detector's two streaming queries. Stops both on exit when used as a context manager."""

    intake: StreamingQuery
    alerts: StreamingQuery

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query in self:
            query.stop()

    def await_records(self) -> None:
        """Block until every record sent so far has been read. Assumes processing time."""
        now = datetime.now(UTC)
        for query in self:
            _await_time_progress(query, lambda progress: progress.timestamp, now)

    def await_window_end(self, window_duration: timedelta) -> None:
        """Block until the current window's alerts have been stored. Assumes processing time."""
        now = datetime.now(UTC)
        window_end = now + (EPOCH - now) % window_duration
        _await_time_progress(
            self.alerts,
            lambda progress: progress.eventTime.get("watermark"),
            window_end,
        )


@dataclass(frozen=True)
class Detector:
    """Turns a stream of records, in arrival order, into alerts and landed transactions.

    Windows are based on ``arrived_at`` rather than the payload's timestamp, so there is no late
    data. ``detected_at`` defaults to the window end, which makes replays deterministic. With
    ``fail_on_bad``, an invalid record fails the job instead of going to the rejects table.
    """

    outputs: DetectorOutputs
    checkpoint: str
    rule: Rule = STANDARD_RULE
    fail_on_bad: bool = False
    detected_at: Column | None = None

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> DetectorQueries:
        """Start or resume ingestion and alerting as separate queries so neither blocks the other."""
        decoded_df = decode_records(records, self.fail_on_bad)
        return DetectorQueries(
            self.start_intake(decoded_df, every), self.start_alerts(decoded_df, every)
        )

    def start_intake(
        self, decoded_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start only the ingestion query, which lands valid records and quarantines invalid ones."""
        self.outputs.landing.create()
        rejected_payload = F.when(is_rejected(), F.col("payload"))
        ingestion_df = decoded_df.filter(~is_heartbeat()).withColumn(
            "payload", rejected_payload
        )
        checkpoint = f"{self.checkpoint}/intake"
        return for_each_batch(
            ingestion_df, self._land, checkpoint, every, figures=_ingestion_metrics()
        )

    def start_alerts(
        self, decoded_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start only the alert query. Its progress includes observed metrics under ``alerts``."""
        self.outputs.alerts.create()
        alerts = to_alerts(
            arrival_totals(decoded_df, self.rule), self.rule, self.detected_at
        )
        observed_df = alerts.observe("alerts", *_alert_metrics())
        metrics = [*_alert_metrics(), F.count(refusal_reason(alerts)).alias("refused")]
        checkpoint = f"{self.checkpoint}/alerts"
        return for_each_batch(
            observed_df, self._store, checkpoint, every, figures=metrics
        )

    def _land(self, batch: MicroBatch) -> None:
        if batch.figures["good_records"]:
            self.outputs.landing.land(
                batch.rows.filter(is_valid_record()), batch.commit
            )
        if batch.figures["rejected_records"]:
            self.outputs.rejects.append(rejected_records(batch.rows), batch.commit)
        self._report("intake", batch)

    def _store(self, batch: MicroBatch) -> None:
        if batch.figures["refused"]:
            self.outputs.refused.append(refused_alerts(batch.rows), batch.commit)
        self.outputs.alerts.append(accepted_alerts(batch.rows), batch.commit)
        self._report("alerts", batch)
        log.warning(_ALERTS_FIRED_LOG_FORMAT, batch.figures)

    def _report(self, stage: str, batch: MicroBatch) -> None:
        values = {"stage": stage, "batch_no": batch.number, **batch.figures}
        report_df = single_row_df(
            batch.rows.sparkSession, *typed_values(BATCH_REPORT_SCHEMA, values)
        )
        with _REPORT_LOCK:
            self.outputs.reports.append(report_df, batch.commit)


def aggregate_batch_reports(reports: DataFrame) -> DataFrame:
    """Aggregate the detector's batch reports into a single summary row."""
    sum_cols = ("records_read", "good_records", "alerts_fired", "alert_volume")
    return reports.agg(
        *(sum_or_zero(name).alias(name) for name in sum_cols),
        F.max("largest_alert").alias("largest_alert"),
    )


def _await_time_progress(
    query: StreamingQuery,
    get_timestamp: Callable[[StreamingQueryProgress], str | None],
    target_time: datetime,
) -> None:
    """Block until ``get_timestamp`` reaches ``target_time`` for a completed micro-batch."""
    while True:
        timestamp = query.lastProgress and get_timestamp(query.lastProgress)
        if timestamp and datetime.fromisoformat(timestamp) >= target_time:
            return
        if query.awaitTermination(_POLL_SECONDS):
            raise RuntimeError("the detector stopped before it caught up")


def _ingestion_metrics() -> list[Column]:
    return [
        F.count("*").alias("records_read"),
        F.count_if(is_valid_record()).alias("good_records"),
        F.count_if(is_rejected()).alias("rejected_records"),
    ]


def _alert_metrics() -> list[Column]:
    return [
        F.count("*").alias("alerts_fired"),
        F.sum("total_amount").alias("alert_volume"),
        F.max("total_amount").alias("largest_alert"),
    ]
