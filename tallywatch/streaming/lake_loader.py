"""Incrementally load files from the landing zone into the data lake."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.times import DAY
from tallywatch.jobs.load_cycle import MAX_CYCLE_BYTES, load_backlog
from tallywatch.operators.landing import (
    POLL_INTERVAL,
    SETTLE_TIME,
    audit_files,
    get_loadable_rows,
    parse_lines,
)
from tallywatch.session import cached, new_work_dir
from tallywatch.sources.lake import Lake
from tallywatch.sources.landing import LandingFolder
from tallywatch.sources.tables import FolderTable
from tallywatch.streaming.sinks import MicroBatch, for_each_batch


def start_watcher(
    landing: LandingFolder,
    lake: Lake,
    every: timedelta | None = POLL_INTERVAL,
    settle_time: timedelta = SETTLE_TIME,
    archive_after: timedelta = DAY,
    max_cycle_bytes: int = MAX_CYCLE_BYTES,
) -> StreamingQuery:
    """Run a load cycle on every poll, for files that writers may still be appending to.

    All progress is stored with the lake, so the watcher can be stopped and restarted at any time.
    Any backlog is loaded in cycles of ``max_cycle_bytes``.
    """

    def poll(_: MicroBatch) -> None:
        load_backlog(landing, lake, None, settle_time, archive_after, max_cycle_bytes)

    trigger_stream = lake.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(
        trigger_stream, poll, new_work_dir(lake.spark, "polls"), every
    )


def start_lake_loader(
    lines: DataFrame,
    lake: Lake,
    audit_table: FolderTable,
    checkpoint: str,
    ingested_at: Column | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load a stream of lines from complete files, partitioned by load hour by default.

    Each file must arrive within a single micro-batch, e.g. from an upload log. A file with an
    invalid line is skipped entirely without blocking other files, and is recorded in
    ``audit_table``. Deliver the corrected file under a new name.
    """
    load_time = F.current_timestamp() if ingested_at is None else ingested_at

    def load_batch(batch: MicroBatch) -> None:
        with cached(audit_files(batch.rows)) as audit_df:
            audit_table.append(audit_df, batch.commit)
            lake.append(
                get_loadable_rows(batch.rows, audit_df, F.col("load_time")),
                batch.commit,
            )

    parsed_df = parse_lines(lines).withColumn("load_time", load_time)
    return for_each_batch(parsed_df, load_batch, checkpoint, every)
