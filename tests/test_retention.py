"""Tests for lake data retention and legacy lake migration."""

from itertools import count
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywatch.functions.times import HOUR
from tallywatch.jobs import migration
from tallywatch.jobs.retention import expire, read_expiry_records, retention_cutoff
from tallywatch.sources.lake import Lake, ingest_hour
from tests.crashes import SimulatedCrash, crash_at_file_step
from tests.support import (
    alert,
    make_alerts_df,
    assert_same_rows,
    at,
    make_lake_df,
    lake_row,
    rows,
)

PAYMENTS = [
    *[lake_row(1, 59)] * 2,
    lake_row(2, 60),
    lake_row(3, 0, account="a"),
    lake_row(4, 3600, event_time=None),
    lake_row(5, 7200),
]


def test_retention_deletes_expired_rows_and_keeps_alert_evidence_after_crash(
    spark, tmp_path
):
    alerts = make_alerts_df(spark, [alert(1, 60), alert(2, 61)])
    cutoff = retention_cutoff(at(3 * 3600 + 59), HOUR)
    for step in count(step=2):
        lake = Lake(spark, f"{tmp_path}/{step}")
        lake.append(make_lake_df(spark, PAYMENTS))
        recent_files = {path for path in lake.read().inputFiles() if "hour=12" in path}
        try:
            with crash_at_file_step(step):
                expire(lake, alerts, cutoff)
            completed = True
        except SimulatedCrash:
            completed = False
        expire(lake, alerts, cutoff)

        assert sorted(rows(lake.read(), "amount")) == [(1,), (1,), (5,)]
        assert recent_files < set(lake.read().inputFiles())
        assert sorted(rows(read_expiry_records(lake).filter("rows_deleted > 0"))) == [
            ("2026/02/21/10", 2, 2, at(7200)),
            ("2026/02/21/11", 1, 0, at(7200)),
        ]
        if completed:
            break


@pytest.fixture
def put_old(tmp_path):
    def write(name, **columns):
        path = tmp_path / "old lake" / "transactions" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)

    return write


def test_migration_conforms_mixed_schemas_and_loads_each_file_once(
    spark, tmp_path, put_old
):
    lake = Lake(spark, f"{tmp_path}/lake")
    put_old(
        "2025/12/31/23/a +1.parquet", account_id=["A", "A"], amount=[5, 5], extra=[1, 2]
    )
    put_old(
        "2025/12/31/23/b.parquet",
        account_id=[7],
        amount=[0.5],
        timestamp=[at(0.000001)],
    )
    migration.migrate(f"{tmp_path}/old lake", lake)
    put_old(
        "2026/01/01/00/a.parquet", amount=["2.5"], currency=[None], timestamp=["soon"]
    )
    put_old(
        "2026/01/01/00/b.parquet",
        timestamp=pa.array([at(1)], pa.timestamp("ns", "UTC")),
    )
    for _ in range(2):
        migration.migrate(f"{tmp_path}/old lake", lake)
    assert_same_rows(
        rows(lake.read(), "account_id", "amount", "event_time", ingest_hour()),
        [("A", 5.0, None, "2025/12/31/23")] * 2
        + [
            ("7", 0.5, at(0.000001), "2025/12/31/23"),
            (None, 2.5, None, "2026/01/01/00"),
        ]
        + [(None, None, at(1), "2026/01/01/00")],
    )


def test_migration_commits_nothing_on_row_count_mismatch(spark, tmp_path, put_old):
    lake = Lake(spark, f"{tmp_path}/lake")
    original_conform = migration._conformed
    put_old("2026/01/01/00/a.parquet", amount=[1, 2])
    drop_rows = mock.patch.object(
        migration, "_conformed", lambda df: original_conform(df).limit(1)
    )
    with drop_rows, pytest.raises(migration.MigrationError, match="2026/01/01/00"):
        migration.migrate(f"{tmp_path}/old lake", lake)
    assert lake.read().isEmpty()
