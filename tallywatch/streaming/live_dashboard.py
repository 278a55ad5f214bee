"""An hourly at-risk table, updated incrementally from the alert stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from tallywatch import schemas
from tallywatch.operators.dashboard import add_hourly, hourly_by_account
from tallywatch.sources.tables import FolderTable
from tallywatch.streaming.sinks import MicroBatch, for_each_batch

_SUMMARY_SCHEMA = schemas.table(
    hour_start=TimestampType(),
    account_id=StringType(),
    alert_count=LongType(),
    at_risk_volume=schemas.ACCOUNT_VOLUME_TYPE,
    total_transactions=LongType(),
    last_detected=TimestampType(),
    date=DateType(),
    hour=IntegerType(),
)


class LiveDashboard:
    """Hourly metrics per account, partitioned by date and hour.

    The table is the job's only state, so an alert updates its hour however late it arrives. Each
    micro-batch overwrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = FolderTable(spark, path, _SUMMARY_SCHEMA, ["date", "hour"])

    def start(
        self, alerts: DataFrame, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that updates the table from a stream of alerts."""
        return for_each_batch(alerts, self.add, checkpoint, every)

    def add(self, batch: MicroBatch) -> None:
        """Merge a batch of alerts into the table idempotently."""
        updates = _with_partition_columns(hourly_by_account(batch.rows))
        merged_df = _with_partition_columns(
            add_hourly(updates, self._table.read_partitions_of(updates))
        )
        # Range partitioning distributes many small hours across tasks and splits a large one.
        num_partitions = merged_df.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = merged_df.repartitionByRange(
            num_partitions, "hour_start", "account_id"
        )
        self._table.replace_partitions(repartitioned_df, batch.commit)

    def read(self) -> DataFrame:
        """Read the current table without its partition columns."""
        return self._table.read().drop("date", "hour")


def _with_partition_columns(summaries: DataFrame) -> DataFrame:
    return summaries.withColumns(
        {"date": F.to_date("hour_start"), "hour": F.hour("hour_start")}
    )
