"""Incremental, exactly-once loading from the landing folder into the lake.

Each load cycle writes an audit with one row per file, recording the byte offset loaded so far. The
next cycle resumes from that offset. The audit is written before the data and named after the data's
commit, so it takes effect if and only if that commit is in the lake.
"""

import uuid
from datetime import UTC, datetime, timedelta
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from tallywatch import schemas
from tallywatch.functions.times import EPOCH, MICROSECOND, ceil_time
from tallywatch.operators.bounds import pack_key_ranges
from tallywatch.operators.landing import (
    EMPTY,
    FAILED,
    LOADED,
    SETTLE_TIME,
    WAITING,
    audit_files,
    is_settled,
    get_loadable_rows,
    parse_lines,
)
from tallywatch.session import cached, interim_scope, materialize
from tallywatch.sources.lake import Lake
from tallywatch.sources.landing import LandingFolder
from tallywatch.sources.literals import empty_df

CYCLE_AUDIT_SCHEMA = schemas.table(
    file_path=StringType(),
    modified_at=TimestampType(),
    size=LongType(),
    status=StringType(),
    rows_loaded=LongType(),
    first_bad_line=LongType(),
    loaded_bytes=LongType(),
    is_finished=BooleanType(),
)

# Soft limit on the new data per cycle when loading a backlog.
MAX_CYCLE_BYTES = 16 << 30

# Width of the modification-time buckets used to split a backlog into cycles.
_BACKLOG_STEP = timedelta(seconds=10)

# State marker folders. A cycle is open until its files are archived, then latest, then past.
_OPEN, _LATEST, _PAST = "open", "latest", "past"


def run_load_cycle(
    landing: LandingFolder,
    lake: Lake,
    as_of: datetime | None = None,
    settle_time: timedelta = SETTLE_TIME,
    archive_after: timedelta = timedelta(0),
) -> DataFrame:
    """Load new data from settled files into the hourly partition for ``as_of``; return the audit.

    Each file's new data is loaded atomically. A file with a malformed line (numbered from the start
    of the new data) is retried once it changes, so a partially written line can load later. An
    unreadable file fails without a line number and is retried in the next cycle. Fully loaded files
    are archived once unmodified for ``archive_after``; set it high enough for writers that hold a
    file open to close it.
    """
    as_of = as_of or datetime.now(UTC)
    history = _LoadHistory(landing, lake)
    history.close_open_cycles()
    settled = is_settled(as_of, settle_time)
    archivable = is_settled(as_of, archive_after)
    with interim_scope(lake.spark):
        files = materialize(
            _with_load_progress(landing.listing(), history.known_files())
        )
        eligible_files = files.filter(settled & F.col("known_bad_line").isNull())
        with cached(parse_lines(landing.lines(eligible_files))) as parsed:
            cycle_id = history.open_cycle(
                _build_audit(files, audit_files(parsed), settled, archivable), as_of
            )
            lake.append(
                get_loadable_rows(parsed, history.audit(cycle_id), F.lit(as_of)),
                cycle_id,
            )
    history.close_open_cycles()
    return history.audit(cycle_id)


def load_backlog(
    landing: LandingFolder,
    lake: Lake,
    as_of: datetime | None = None,
    settle_time: timedelta = SETTLE_TIME,
    archive_after: timedelta = timedelta(0),
    cycle_bytes: int = MAX_CYCLE_BYTES,
) -> list[DataFrame]:
    """Load the backlog in size-limited cycles, oldest files first, and return their audits.

    Each cycle loads at most ``cycle_bytes`` of new data, or a single ten-second modification-time
    bucket. Cycles commit independently, so a failure while catching up loses only one cycle's work.
    """
    as_of = as_of or datetime.now(UTC)
    history = _LoadHistory(landing, lake)
    history.close_open_cycles()
    pending_bytes = (
        _with_load_progress(landing.listing(), history.known_files())
        .filter(
            is_settled(as_of, settle_time)
            & F.expr("known_bad_line IS NULL AND start < size")
        )
        .groupBy(F.unix_micros(ceil_time(F.col("modified_at"), _BACKLOG_STEP)))
        .agg(F.sum(F.col("size") - F.col("start")))
    )
    min_file_ages = [
        as_of - (EPOCH + last * MICROSECOND)
        for _, last in pack_key_ranges(pending_bytes, cycle_bytes)
    ]
    return [
        run_load_cycle(landing, lake, as_of, min_file_age, archive_after)
        for min_file_age in [*min_file_ages[:-1], settle_time]
    ]


class _LoadHistory:
    """Load cycle audits and state markers for one landing folder, stored in the lake."""

    def __init__(self, landing: LandingFolder, lake: Lake) -> None:
        self._landing, self._lake = landing, lake
        self._home = (
            f"{lake.path}/_cycles/{sha256(landing.location.encode()).hexdigest()[:16]}"
        )

    def audit(self, cycle_id: str) -> DataFrame:
        return self._lake.spark.read.schema(CYCLE_AUDIT_SCHEMA).parquet(
            f"{self._home}/audits/{cycle_id}"
        )

    def known_files(self) -> DataFrame:
        """Return the latest audit, excluding archived files since new files may reuse their names."""
        for latest_id in self._cycles(_LATEST)[-1:]:
            return self._landing.without_archived(self.audit(latest_id), latest_id)
        return empty_df(self._lake.spark, CYCLE_AUDIT_SCHEMA)

    def open_cycle(self, audit: DataFrame, as_of: datetime) -> str:
        last_sequence = max(
            (int(name.partition("-")[0]) for name in self._cycles(_LATEST)), default=0
        )
        cycle_id = f"{last_sequence + 1:010d}-{as_of.astimezone(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        audit.write.parquet(f"{self._home}/audits/{cycle_id}")
        self._lake.files.make_folder(f"{self._home}/{_OPEN}/{cycle_id}")
        return cycle_id

    def close_open_cycles(self) -> None:
        """Archive the finished files of committed open cycles, and abandon uncommitted cycles."""
        for cycle_id in self._cycles(_OPEN):
            is_committed = self._lake.holds(cycle_id)
            finished_files = self.audit(cycle_id).filter("is_finished")
            if is_committed and not finished_files.isEmpty():
                self._landing.archive(finished_files, cycle_id)
            self._mark(cycle_id, _OPEN, _LATEST if is_committed else _PAST)
        for cycle_id in self._cycles(_LATEST)[:-1]:
            self._mark(cycle_id, _LATEST, _PAST)

    def _cycles(self, state: str) -> list[str]:
        return [
            entry.name for entry in self._lake.files.entries(f"{self._home}/{state}")
        ]

    def _mark(self, cycle_id: str, old_state: str, new_state: str) -> None:
        self._lake.files.move(
            f"{self._home}/{old_state}/{cycle_id}",
            f"{self._home}/{new_state}/{cycle_id}",
        )


def _with_load_progress(listing: DataFrame, known_files: DataFrame) -> DataFrame:
    """Add each file's ``start`` byte offset and, if the file is unchanged, its known bad line.

    A file smaller than its loaded offset is treated as replaced and is read from offset 0.
    """
    previous_state = known_files.select("file_path", F.struct("*").alias("before"))
    loaded_bytes = F.col("before.loaded_bytes")
    is_unchanged = F.expr("size = before.size AND modified_at = before.modified_at")
    return listing.join(previous_state, "file_path", "left").select(
        *listing.columns,
        F.when(loaded_bytes <= F.col("size"), loaded_bytes).otherwise(0).alias("start"),
        F.when(is_unchanged, F.col("before.first_bad_line")).alias("known_bad_line"),
    )


def _build_audit(
    files: DataFrame, parse_audit: DataFrame, settled: Column, archivable: Column
) -> DataFrame:
    """Join the file listing with ``parse_audit`` to build one audit row per listed file."""
    status = (
        F.when(~settled, WAITING)
        .when(F.col("known_bad_line").isNotNull() | (F.col("status") == FAILED), FAILED)
        .when((F.col("start") > 0) | (F.col("status") == LOADED), LOADED)
        .otherwise(EMPTY)
    )
    return files.join(parse_audit.drop("modified_at"), "file_path", "left").select(
        "file_path",
        "modified_at",
        "size",
        status.alias("status"),
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
        F.coalesce("known_bad_line", "first_bad_line").alias("first_bad_line"),
        F.when(status == LOADED, F.col("size"))
        .otherwise(F.col("start"))
        .alias("loaded_bytes"),
        ((status == LOADED) & archivable).alias("is_finished"),
    )
