"""Tests for ingesting on-disk landing files into the lake. Malformed files are synthetic."""

import os
from datetime import timedelta
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallywatch.jobs.lake_loading import merge_into_lake
from tallywatch.jobs.load_cycle import load_backlog, run_load_cycle
from tallywatch.operators.landing import audit_files, parse_lines
from tallywatch.session import materialize
from tallywatch.sources import remote
from tallywatch.sources.lake import Lake, ingest_hour
from tallywatch.sources.landing import LandingFolder
from tallywatch.sources.tables import FolderTable
from tallywatch.sources.topics import FolderLog
from tallywatch.streaming.lake_loader import start_lake_loader
from tests.crashes import SimulatedCrash, inject_crash
from tests.support import at, make_lake_df, lake_row, message, rows

AS_OF = at(245)
AS_OF_EPOCH_SECONDS = int(AS_OF.timestamp())


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing zone+1"


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, str(folder))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def put(folder):
    def write(name, *lines, age=60):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())
        os.utime(path, (AS_OF_EPOCH_SECONDS - age, AS_OF_EPOCH_SECONDS - age))

    return write


def names(folder):
    return {path.name for path in folder.glob("*.*")}


def list_archived_files(folder):
    return sorted(path.name for path in folder.glob("archived/*/*"))


def read_amounts(lake):
    return sorted(amount for (amount,) in rows(lake.read(), "amount"))


def test_cycle_loads_and_archives_only_valid_files_past_min_age(
    put, folder, landing, lake
):
    late_message = message(None, timestamp="2020-01-01T00:00:00Z")
    put("settled +%41.jsonl", message(1) + "\r", "  ", late_message)
    put("boundary.jsonl", message("3", account=None), age=10)
    put("fresh.jsonl", message(4), age=9)
    put("empty.jsonl")
    put("blank.jsonl", "", " ")
    put("broken.jsonl", message(5), "", "{bad")
    put("notes.txt", message(6))
    put("upper.JSONL", message(7))
    put("day=1/nested.jsonl", message(8))

    audit = run_load_cycle(landing, lake, AS_OF)

    assert sorted(
        rows(audit, "file_path", "status", "rows_loaded", "first_bad_line")
    ) == [
        ("blank.jsonl", "empty", 0, None),
        ("boundary.jsonl", "loaded", 1, None),
        ("broken.jsonl", "failed", 0, 3),
        ("empty.jsonl", "empty", 0, None),
        ("fresh.jsonl", "waiting", 0, None),
        ("settled +%41.jsonl", "loaded", 2, None),
    ]
    assert set(rows(lake.read(), "amount", ingest_hour())) == {
        (amount, "2026/02/21/10") for amount in (1.0, None, 3.0)
    }
    assert list_archived_files(folder) == ["boundary.jsonl", "settled +%41.jsonl"]
    assert len(names(folder)) == 6


def test_later_cycles_load_only_newly_eligible_files(put, landing, lake):
    put("early.jsonl", message(1))
    put("fresh.jsonl", message(2), age=0)
    row_counts = []
    for delay in (0, 0, 10):
        run_load_cycle(landing, lake, AS_OF + timedelta(seconds=delay))
        row_counts.append(lake.read().count())
    assert row_counts == [1, 1, 2]


def test_backlog_loads_oldest_first_in_size_limited_cycles(put, folder, landing, lake):
    for amount, age in ((1, 300), (2, 200), (3, 100), (4, 5)):
        put(f"{amount}.jsonl", message(amount), age=age)
    audits = load_backlog(landing, lake, AS_OF, cycle_bytes=2 * len(message(1)))
    loaded_files = [
        sorted(rows(audit.filter("rows_loaded > 0"), "file_path")) for audit in audits
    ]
    assert loaded_files == [[("1.jsonl",), ("2.jsonl",)], [("3.jsonl",)]]
    assert read_amounts(lake) == [1, 2, 3]
    assert names(folder) == {"4.jsonl"}


def test_reused_file_name_does_not_overwrite_lake_or_archive(
    put, folder, landing, lake
):
    for amount in (1, 2):
        put("same.jsonl", message(amount))
        run_load_cycle(landing, lake, AS_OF)
    assert sorted(rows(lake.read(), "amount")) == [(1.0,), (2.0,)]
    assert list_archived_files(folder) == ["same.jsonl"] * 2


def test_cycle_supports_hadoop_only_filesystem(spark, tmp_path, put, folder, lake):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    put("only.jsonl", message(1))
    run_load_cycle(
        LandingFolder(spark, f"viewfs://test/data/{folder.name}"), lake, AS_OF
    )
    assert rows(lake.read(), "file_path") == [("only.jsonl",)]
    assert list_archived_files(folder) == ["only.jsonl"]


def test_cycle_accepts_unusual_file_names_and_rejects_byte_order_mark(
    put, landing, lake
):
    unusual_names = ["_a.jsonl", ".b.jsonl", "tx_10:00.jsonl", "語" * 83 + ".jsonl"]
    for name in unusual_names:
        put(name, message(1))
    put("marked.jsonl", "\ufeff" + message(2))
    audit = dict(rows(run_load_cycle(landing, lake, AS_OF), "file_path", "status"))
    assert audit == dict.fromkeys(unusual_names, "loaded") | {"marked.jsonl": "failed"}
    assert read_amounts(lake) == [1] * 4


def test_unreadable_file_is_retried_without_blocking_others(put, folder, landing, lake):
    put("good.jsonl", message(1))
    put("flaky.jsonl", message(2))
    stale_listing = materialize(landing.listing())
    put("flaky.jsonl")
    with mock.patch.object(landing, "listing", return_value=stale_listing):
        audit = dict(rows(run_load_cycle(landing, lake, AS_OF), "file_path", "status"))
    assert (audit, read_amounts(lake)) == (
        {"good.jsonl": "loaded", "flaky.jsonl": "failed"},
        [1],
    )
    put("flaky.jsonl", message(2))
    run_load_cycle(landing, lake, AS_OF)
    assert read_amounts(lake) == [1, 2]


def test_appending_to_file_before_archival_creates_no_duplicates(
    put, folder, landing, lake
):
    def append_then_archive(files, label):
        put("growing.jsonl", message(1), message(2))
        LandingFolder.archive(landing, files, label)

    put("growing.jsonl", message(1))
    with mock.patch.object(landing, "archive", append_then_archive):
        run_load_cycle(landing, lake, AS_OF)
    assert (read_amounts(lake), names(folder)) == ([1], {"growing.jsonl"})
    run_load_cycle(landing, lake, AS_OF)
    assert (read_amounts(lake), list_archived_files(folder)) == (
        [1, 2],
        ["growing.jsonl"],
    )


def test_truncated_line_is_not_retried_until_file_size_changes(put, landing, lake):
    def run_cycle():
        return rows(
            run_load_cycle(landing, lake, AS_OF, archive_after=timedelta(days=1)),
            "status",
        )

    put("open.jsonl", message(1))
    run_cycle()
    put("open.jsonl", message(1), message(2)[:9])
    assert run_cycle() == [("failed",)]
    put("open.jsonl", message(1), "{}".ljust(9))
    assert run_cycle() == [("failed",)]
    put("open.jsonl", message(1), message(2))
    assert (run_cycle(), read_amounts(lake)) == ([("loaded",)], [1, 2])


@settings(database=None, deadline=None)
@given(st.text("a\r\n", max_size=30), st.integers(1, 8), st.integers(0, 3))
def test_each_line_is_read_once_for_any_block_size(text, block_size, start):
    data = f"{'x' * start}{text}later".encode()
    end = start + len(text)
    actual = [
        line.decode()
        for offset in range(start, end, block_size)
        for line in remote._read_lines_in_range(
            lambda n, pos: data[pos : pos + n],
            start,
            offset,
            min(offset + block_size, end),
            end,
        )
    ]
    expected = text.replace("\r\n", "\n").split("\n")
    assert actual == (expected if expected[-1] else expected[:-1])


@pytest.mark.parametrize(
    "step", [(Lake, "append"), (Lake, "_apply"), (LandingFolder, "archive")]
)
def test_next_cycle_recovers_from_crash(put, folder, landing, lake, step):
    put("only.jsonl", message(1))
    with inject_crash(*step), pytest.raises(SimulatedCrash):
        run_load_cycle(landing, lake, AS_OF)
    run_load_cycle(landing, lake, AS_OF + timedelta(hours=1))
    assert lake.read().count() == 1
    assert (len(names(folder)), len(list_archived_files(folder))) == (0, 1)


def test_multi_block_file_fails_as_a_whole_and_reports_first_bad_line(
    spark, put, folder
):
    put("large.jsonl", *[message(1)] * 700, "{bad", *[message(1)] * 299, "{bad")
    lines = LandingFolder(spark, str(folder), block_bytes=4096).lines()
    assert lines.select("block").distinct().count() > 5
    assert rows(audit_files(parse_lines(lines)), "status", "first_bad_line") == [
        ("failed", 701)
    ]


def test_stream_loads_each_file_exactly_once_despite_mid_batch_crash(
    spark, tmp_path, put, landing, lake
):
    audit = FolderTable(spark, f"{tmp_path}/audit")
    uploads = FolderLog(spark, f"{tmp_path}/uploads", landing.lines().schema)

    def run_loader():
        lines = uploads.stream()
        checkpoint = f"{tmp_path}/checkpoint"
        start_lake_loader(
            lines, lake, audit, checkpoint, F.lit(AS_OF)
        ).awaitTermination()

    put("first.jsonl", message(1))
    put("broken.jsonl", message(9), "{bad")
    uploads.append(landing.lines())
    run_loader()
    put("second but older.jsonl", message(2), age=30 * 86_400)
    uploads.append(landing.lines().filter("file_path LIKE 'second%'"))
    with inject_crash(lake, "append"), pytest.raises(StreamingQueryException):
        run_loader()
    run_loader()
    run_loader()

    assert sorted(rows(lake.read(), "amount")) == [(1.0,), (2.0,)]
    assert sorted(rows(audit.read(), "file_path", "status")) == [
        ("broken.jsonl", "failed"),
        ("first.jsonl", "loaded"),
        ("second but older.jsonl", "loaded"),
    ]


def test_merge_inserts_first_record_per_new_transaction_id(
    spark, tmp_path, put, landing, lake
):
    lake.append(make_lake_df(spark, [lake_row(1, transaction_id="held")]))
    older = {2: "held", 3: "new", 4: "new"}
    put(
        "b.jsonl",
        *(message(amount, transaction_id=txn_id) for amount, txn_id in older.items()),
    )
    put("a.jsonl", message(5, transaction_id="new"), message(6), age=0)
    put("broken.jsonl", message(7, transaction_id="lost"), "{bad")
    bad_files, no_id_table = (
        FolderTable(spark, f"{tmp_path}/{name}") for name in ("bad", "no_id")
    )
    for _ in range(2):
        merge_into_lake(landing.lines(), lake, bad_files, no_id_table, commit="once")

    assert sorted(rows(lake.read(), "transaction_id", "amount")) == [
        ("held", 1.0),
        ("new", 3.0),
    ]
    assert rows(bad_files.read(), "file_path") == [("broken.jsonl",)]
    assert rows(no_id_table.read(), "amount") == [(6.0,)]
