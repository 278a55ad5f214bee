"""Write-once storage for a streaming job's input rows, with lookup by time range."""

from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tallywatch import schemas
from tallywatch.functions.times import HOUR, to_micros
from tallywatch.sources.tables import FolderTable
from tallywatch.streaming.sinks import MicroBatch

_PARTITION_TYPES = {"last_hour": LongType(), "span": StringType()}
_MIN_TIME = -(2**62)


class _BatchSpan(NamedTuple):
    last: int
    first: int
    batch_no: int
    folder: str


class Journal:
    """An append-only table with one partition per micro-batch, named after its time range.

    Partitions are grouped by the hour in which they end, so reading recent rows does not list old
    partitions. Times are in epoch microseconds.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_col: str
    ) -> None:
        table_schema = schemas.table(schema, **_PARTITION_TYPES)
        self._table = FolderTable(
            spark, path, table_schema, list(_PARTITION_TYPES), resize=False
        )
        self._time = F.unix_micros(time_col)

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        """Append rows from a micro-batch idempotently."""
        min_time, max_time = df.agg(F.min(self._time), F.max(self._time)).first()
        if min_time is not None:
            partition_values = (
                max_time // to_micros(HOUR),
                f"{max_time}_{min_time}_{batch.number}",
            )
            output_df = df.withColumns(
                dict(zip(_PARTITION_TYPES, map(F.lit, partition_values)))
            )
            self._table.append(output_df, batch.commit)

    def clock(self, batch_no: int) -> int:
        """Return the maximum timestamp seen up to and including the given micro-batch."""
        end_times = (
            span.last for span in self._latest_first() if span.batch_no <= batch_no
        )
        return next(end_times, _MIN_TIME)

    def between(self, start_time: int, end_time: int) -> DataFrame:
        """Read the rows from ``start_time`` to ``end_time``, inclusive."""
        recent_spans = takewhile(
            lambda span: span.last >= start_time, self._latest_first()
        )
        df = self._table.read_folders(
            span.folder for span in recent_spans if span.first <= end_time
        )
        return df.filter(self._time.between(start_time, end_time)).drop(
            *_PARTITION_TYPES
        )

    def _latest_first(self) -> Iterator[_BatchSpan]:
        for hour in sorted(map(int, self._values("")), reverse=True):
            folder = f"last_hour={hour}"
            spans = (
                _BatchSpan(*map(int, name.split("_")), f"{folder}/span={name}")
                for name in self._values(folder)
            )
            yield from sorted(spans, reverse=True)

    def _values(self, folder: str) -> list[str]:
        entries = self._table.files.entries(f"{self._table.path}/{folder}")
        return [entry.name.partition("=")[2] for entry in entries if "=" in entry.name]
