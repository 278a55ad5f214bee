"""Lake maintenance: small-file compaction and repartitioning, preserving every row."""

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallywatch import schemas
from tallywatch.sources.lake import LAKE_ROW_SCHEMA, Lake, ingest_hour
from tallywatch.sources.tables import FolderTable

TARGET_FILE_BYTES = 128 * 2**20

# Only compact an hourly partition that has at least this multiple of its target file count.
_COMPACTION_FILE_RATIO = 1.5

# Hourly partitions per commit. Limits both the work lost on failure and the broadcast plan's size.
_HOURS_PER_COMMIT = 24 * 31


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain exactly the same rows as the originals."""


def compact(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each hourly partition that has too many files for its size.

    The compacted files are validated against the originals before replacing them.
    """
    lake.create()
    target_file_count = F.ceil(F.col("byte_count") / target_bytes)
    fragmented = lake.inventory().filter(
        F.col("file_count") >= _COMPACTION_FILE_RATIO * target_file_count
    )
    hourly_targets = sorted(
        fragmented.select("ingest_hour", target_file_count).collect()
    )
    for offset in range(0, len(hourly_targets), _HOURS_PER_COMMIT):
        _rewrite_hours(lake, dict(hourly_targets[offset : offset + _HOURS_PER_COMMIT]))


def rewrite_by_event_date(transactions: DataFrame, path: str) -> DataFrame:
    """Idempotently copy lake rows to a table partitioned by ``event_date`` and return that table."""
    output_schema = schemas.table(transactions.schema, event_date=DateType())
    table = FolderTable(transactions.sparkSession, path, output_schema, ["event_date"])
    table.append(
        transactions.withColumn("event_date", F.to_date("event_time")), commit="rewrite"
    )
    return table.read()


def _rewrite_hours(lake: Lake, file_counts: dict[str, int]) -> None:
    """Rewrite each hourly partition to its target file count, using one task per output file."""
    *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    plan = lake.spark.createDataFrame(
        pa.table(
            [list(file_counts), list(file_counts.values()), task_offsets],
            names=["planned_hour", "file_count", "first_task"],
        )
    )
    partition_filter = ingest_hour().isin(*file_counts)
    # Hash the source file and row index to spread out duplicate rows and keep retries deterministic.
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    task_id = F.col("first_task") + F.pmod("origin", "file_count")
    repartitioned = (
        lake.read()
        .filter(partition_filter)
        .withColumn("origin", position_hash)
        .join(F.broadcast(plan), ingest_hour() == F.col("planned_hour"))
        .repartitionById(num_tasks, task_id.cast("int"))
        .select(*lake.schema.names)
    )
    lake.replace_partitions(
        repartitioned, check=partial(_validate_compacted_rows, lake, partition_filter)
    )


def _validate_compacted_rows(lake: Lake, hours: Column, compacted: DataFrame) -> None:
    # Re-listing the lake also detects concurrent loads committed during the rewrite.
    signed_rows = (
        lake.read()
        .filter(hours)
        .withColumn("sign", F.lit(1))
        .unionByName(compacted.withColumn("sign", F.lit(-1)))
    )
    row_hash = F.hash(*LAKE_ROW_SCHEMA.names).cast("decimal(16,0)")
    mismatch = (
        signed_rows.groupBy(ingest_hour())
        .agg(
            F.sum("sign").alias("rows"),
            F.sum(row_hash * F.col("sign")).alias("content"),
        )
        .filter((F.col("rows") != 0) | (F.col("content") != 0))
        .first()
    )
    if mismatch:
        raise CompactionError(
            f"hour {mismatch.ingest_hour} changed; its old files are kept"
        )
