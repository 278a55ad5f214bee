"""The message log between publisher and detector: a Kafka topic or a file-based substitute.

Both use the same record schema: ``partition_no``, ``record_offset``, ``record_key``, ``payload``
and ``arrived_at``.
"""

from collections.abc import Iterator, Mapping
from copy import copy
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tallywatch import schemas
from tallywatch.sources.files import HadoopFileSystem
from tallywatch.sources.tables import FolderTable

# Size limits for a single micro-batch.
BATCH_RECORDS = 20_000_000
BATCH_BYTES = 2 << 30

_SEGMENT = "segment"


class FolderLog:
    """An append-only log stored as numbered segments that a stream reads sequentially.

    A micro-batch reads all new segments, or at most ``batch_bytes`` of their files. That limit
    can split a segment, so use it only for readers that do not depend on row order. Readers that
    do should process ``backlog_parts`` first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        batch_bytes: int | None = None,
    ) -> None:
        table_schema = schemas.table(schema, **{_SEGMENT: IntegerType()})
        self._table = FolderTable(spark, path, table_schema, [_SEGMENT], resize=False)
        self._staged = f"{self._table.path}/_staged/segments"
        self._columns = schema.names
        self._streamed = self._table.path
        self._limits = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}

    def append(self, df: DataFrame, commit: str | None = None) -> None:
        """Append the rows as the next segment."""
        self._table.finish_interrupted()
        segment = F.lit(self._last_segment() + 1).alias(_SEGMENT)
        self._table.append(df.select(*self._columns, segment), commit)

    def holds(self, commit: str) -> bool:
        """Return whether rows have already been appended under this commit ID."""
        return self._table.holds(commit)

    def stage(self, df: DataFrame, segment: Column) -> None:
        """Stage several segments in one write. Each is hidden from readers until released."""
        segmented_df = df.select(*self._columns, segment.alias(_SEGMENT))
        segmented_df.write.partitionBy(_SEGMENT).parquet(self._staged)

    def release(self, segment: int) -> None:
        """Publish a staged segment to readers, if it has any rows."""
        segment_dir = f"{_SEGMENT}={segment}"
        if self._table.files.exists(f"{self._staged}/{segment_dir}"):
            self._table.files.move(
                f"{self._staged}/{segment_dir}", f"{self._table.path}/{segment_dir}"
            )

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return self._table.read().drop(_SEGMENT)

    def read_last(self) -> DataFrame:
        """Read the latest segment."""
        self._table.finish_interrupted()
        return self._table.read_folders([f"{_SEGMENT}={self._last_segment()}"]).drop(
            _SEGMENT
        )

    def stream(self) -> DataFrame:
        """Stream the log from the earliest segment."""
        return self._segments().drop(_SEGMENT)

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """Stream the log, skipping segments that existed when ``checkpoint`` was first used."""
        fs = HadoopFileSystem(self._table.spark, checkpoint)
        marker_dir = f"{checkpoint}/backlog"
        if not fs.entries(marker_dir):
            fs.make_folder(f"{marker_dir}/{self._last_segment()}")
        last_backlog_segment = int(fs.entries(marker_dir)[0].name)
        return (
            self._segments()
            .filter(F.col(_SEGMENT) > last_backlog_segment)
            .drop(_SEGMENT)
        )

    def backlog_parts(
        self, checkpoint: str, max_chunk_bytes: int = BATCH_BYTES
    ) -> Iterator[Self]:
        """Yield the unread segments in order, in chunks that can each be streamed as a log.

        A chunk holds at most ``max_chunk_bytes``, or a single segment. Stream each to completion
        under ``checkpoint`` before requesting the next, which marks it as read. The last chunk is
        not yielded: the stream over the full log reads it as its first batch.
        """
        fs = HadoopFileSystem(self._table.spark, checkpoint)
        marker_dir = f"{checkpoint}/caught_up"
        last_read_segment = max(
            (int(entry.name) for entry in fs.entries(marker_dir)), default=-1
        )
        segment_dirs, chunk_bytes = [], 0
        for segment in (n for n in self._segment_numbers() if n > last_read_segment):
            segment_dir = f"{_SEGMENT}={segment}"
            segment_bytes = self._table.files.size(f"{self._table.path}/{segment_dir}")
            if segment_dirs and chunk_bytes + segment_bytes > max_chunk_bytes:
                chunk = copy(self)
                chunk._streamed = f"{self._table.path}/{{{','.join(segment_dirs)}}}"
                yield chunk
                fs.make_folder(f"{marker_dir}/{segment - 1}")
                segment_dirs, chunk_bytes = [], 0
            segment_dirs.append(segment_dir)
            chunk_bytes += segment_bytes

    def _segments(self) -> DataFrame:
        self._table.files.make_folder(self._table.path)
        reader = self._table.spark.readStream.options(
            basePath=self._table.path, **self._limits
        )
        return reader.schema(self._table.schema).parquet(self._streamed)

    def _segment_numbers(self) -> list[int]:
        name_parts = (
            entry.name.partition("=")
            for entry in self._table.files.entries(self._table.path)
        )
        return sorted(int(value) for key, _, value in name_parts if key == _SEGMENT)

    def _last_segment(self) -> int:
        return max(self._segment_numbers(), default=-1)


class FolderTopic(FolderLog):
    """A file-based topic. The publisher supplies the offsets and arrival times."""

    def __init__(
        self, spark: SparkSession, path: str, batch_bytes: int | None = None
    ) -> None:
        super().__init__(spark, path, schemas.TOPIC_RECORD, batch_bytes)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package on the classpath.

    ``options`` are passed through to the connector, e.g. security settings or
    ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    name: str = "transactions"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, records: DataFrame, commit: str | None = None) -> None:
        """Write the records to Kafka. ``commit`` is ignored, so a retry may produce duplicates."""
        to_kafka_rows(records).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        return self._stream("earliest")

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """Stream the topic from the latest offsets, which Spark itself saves in ``checkpoint``."""
        return self._stream("latest")

    def writer_options(self) -> dict[str, str]:
        """Return the connector's write options, with leader-only acknowledgements by default."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "1",
        }
        return defaults | dict(self.options)

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the connector's read options. A backlog is read in batches of bounded size."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "groupIdPrefix": "tallywatch",
            "maxOffsetsPerTrigger": str(BATCH_RECORDS),
        }
        return defaults | dict(self.options)

    def _stream(self, starting_offsets: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka")
        return from_kafka_rows(
            reader.options(**self.reader_options(starting_offsets)).load()
        )


Topic = FolderTopic | KafkaTopic


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema. Kafka assigns the partitions and offsets."""
    return records.select(
        F.col("record_key").alias("key"), F.col("payload").alias("value")
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    return kafka_df.select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("arrived_at"),
    )
