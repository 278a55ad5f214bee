"""Tests for lake partitioning, compaction and incrementally maintained window totals."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from unittest import mock

import pytest

from tallywatch.jobs.lake_upkeep import CompactionError, compact
from tallywatch.jobs.restatement import WindowLedger
from tallywatch.operators.detection import aggregate_windows
from tallywatch.sources.exports import read_export
from tallywatch.sources.lake import Lake, ingest_hour
from tests.crashes import SimulatedCrash, crash_at_file_step
from tests.support import assert_same_rows, executed_plan, make_lake_df, lake_row, rows

NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def fragmented(spark, lake):
    """A lake with three appends (with duplicates and nulls) to two hours and one to a third."""
    for _ in range(3):
        lake.append(
            make_lake_df(spark, [lake_row(1), lake_row(None, 3600, account=None)] * 50)
        )
    lake.append(make_lake_df(spark, [lake_row(3, 7200)]))
    return lake


def file_counts(lake):
    return [
        count
        for _, count in sorted(rows(lake.inventory(), "ingest_hour", "file_count"))
    ]


def test_rows_are_partitioned_by_zero_padded_ingest_hour(spark, lake):
    lake.append(
        make_lake_df(spark, [lake_row(1, ingested_at=NEW_YEAR + timedelta(hours=3.9))])
    )
    assert lake.partitions() == ["year=2026/month=01/day=01/hour=03"]


def test_read_hours_prunes_partitions_across_year_boundary(spark, lake):
    hours = [-49, -3, -2, -1, 0, 1, 2, 49]
    payments = [
        lake_row(hour, ingested_at=NEW_YEAR + timedelta(hours=hour)) for hour in hours
    ]
    lake.append(make_lake_df(spark, payments))
    result_df = lake.read_hours(
        NEW_YEAR - timedelta(hours=1.5), NEW_YEAR + timedelta(hours=1.5)
    )
    assert sorted(rows(result_df, "amount")) == [(-2.0,), (-1.0,), (0.0,), (1.0,)]
    assert len(result_df.inputFiles()) == 6
    assert "PartitionFilters: [(concat_ws(/, year" in executed_plan(result_df)


def test_compaction_merges_small_files_preserves_rows_and_is_idempotent(fragmented):
    before = Counter(rows(fragmented.read()))
    assert file_counts(fragmented) == [3, 3, 1]
    compact(fragmented)
    assert file_counts(fragmented) == [1, 1, 1]
    assert Counter(rows(fragmented.read())) == before

    compacted_files = set(fragmented.read().inputFiles())
    compact(fragmented)
    assert set(fragmented.read().inputFiles()) == compacted_files


def test_compaction_splits_partitions_above_target_size(fragmented):
    before = Counter(rows(fragmented.read()))
    max_partition_bytes = max(
        size for (size,) in rows(fragmented.inventory(), "byte_count")
    )
    compact(fragmented, target_bytes=max_partition_bytes // 2 + 1)
    assert file_counts(fragmented) == [2, 2, 1]
    assert Counter(rows(fragmented.read())) == before


@pytest.mark.parametrize("step", [1, 3, 5])
def test_compaction_can_be_retried_after_crash(fragmented, step):
    before = Counter(rows(fragmented.read()))
    with crash_at_file_step(step), pytest.raises(SimulatedCrash):
        compact(fragmented)
    compact(fragmented)
    assert file_counts(fragmented) == [1, 1, 1]
    assert Counter(rows(fragmented.read())) == before


def test_compaction_aborts_on_concurrent_append(spark, fragmented):
    original_write = fragmented._write

    def write_then_append(*args):
        original_write(*args)
        Lake(spark, fragmented.path).append(make_lake_df(spark, [lake_row(9)]))

    with mock.patch.object(fragmented, "_write", write_then_append), pytest.raises(
        CompactionError
    ):
        compact(fragmented)
    assert Counter(rows(fragmented.read(), ingest_hour()))["2026/02/21/10",] == 151


def test_incremental_totals_match_full_recomputation(spark, tmp_path, awkward_export):
    transactions = read_export(spark, awkward_export, "lake_transactions")
    ledger = WindowLedger(spark, str(tmp_path))
    ledger.load(transactions.filter(transactions.ingested_at < NEW_YEAR))
    ledger.load(transactions)
    totals = ledger.totals()
    assert_same_rows(
        rows(totals), rows(aggregate_windows(transactions), *totals.columns)
    )


def test_late_rows_raise_withdraw_and_revise_alerts(spark, tmp_path):
    def late_row(day, amount):
        return lake_row(
            amount, event_time=NEW_YEAR, ingested_at=NEW_YEAR + timedelta(days=day)
        )

    ledger = WindowLedger(spark, str(tmp_path))
    ledger.load(
        make_lake_df(spark, map(late_row, range(1, 5), [10000.004, 0.004, 5, -6]))
    )
    assert rows(
        ledger.restatements().orderBy("load_date"), "old_total", "new_total", "effect"
    ) == [
        (None, 10000.0, "none"),
        (10000.0, 10000.01, "raised"),
        (10000.01, 10005.01, "revised"),
        (10005.01, 9999.01, "withdrawn"),
    ]
