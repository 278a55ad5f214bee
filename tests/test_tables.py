"""Test that FolderTable applies each write exactly once, even if the writer crashes at any step."""

from contextlib import suppress
from itertools import count
from unittest import mock

import pytest
from pyspark.sql.types import IntegerType

from tallywatch import schemas
from tallywatch.sources.files import HadoopFileSystem
from tallywatch.sources.tables import FolderTable, IncompleteWriteError
from tests.crashes import SimulatedCrash, crash_at_file_step
from tests.support import make_df, rows

SCHEMA = schemas.table(value=IntegerType(), part=IntegerType())


def values(spark, *pairs):
    return make_df(
        spark, SCHEMA, ({"value": value, "part": part} for value, part in pairs)
    )


def create_table(spark, path):
    return FolderTable(spark, str(path), SCHEMA, ["part"])


def test_table_reads_as_empty_before_and_after_creation(spark, tmp_path):
    table = create_table(spark, tmp_path / "table")
    assert table.read().columns == ["value", "part"] and table.read().isEmpty()
    table.append(values(spark))
    assert table.read().isEmpty()


def test_append_is_idempotent_only_with_commit_id(spark, tmp_path):
    table = create_table(spark, tmp_path)
    for _ in range(2):
        table.append(values(spark, (1, 1)), commit="s3a://any/name=1")
        table.append(values(spark, (2, 1)))
    assert sorted(rows(table.read())) == [(1, 1), (2, 1), (2, 1)]


def test_replace_partitions_overwrites_only_affected_partitions_and_archives_old_files(
    spark, tmp_path
):
    table = create_table(spark, tmp_path)
    table.append(values(spark, (1, 1), (2, 2)))
    old_files = {path.name for path in tmp_path.glob("part=1/*.parquet")}
    table.replace_partitions(values(spark, (10, 1), (30, 3)))
    assert sorted(rows(table.read())) == [(2, 2), (10, 1), (30, 3)]
    assert {path.name for path in tmp_path.glob("_replaced/**/*.parquet")} == old_files


def test_write_with_many_files_moves_them_on_executors(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), resize=False)
    with mock.patch.object(
        HadoopFileSystem, "move", autospec=True, side_effect=HadoopFileSystem.move
    ) as mock_move:
        table.append(spark.range(100, numPartitions=50))
    assert mock_move.call_count == 1
    assert sorted(rows(table.read())) == [(number,) for number in range(100)]


def test_failed_validation_leaves_table_unchanged(spark, tmp_path):
    def fail_validation(staged_df):
        raise ValueError(rows(staged_df))

    table = create_table(spark, tmp_path)
    table.append(values(spark, (1, 1)))
    with pytest.raises(ValueError, match=r"\(10, 1\)"):
        table.replace_partitions(values(spark, (10, 1)), check=fail_validation)
    table.create()
    assert rows(table.read()) == [(1, 1)]


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        (FolderTable.append, [(1, 1), (2, 2), (10, 1), (30, 3)]),
        (FolderTable.replace_partitions, [(2, 2), (10, 1), (30, 3)]),
    ],
    ids=["append", "replace"],
)
def test_write_can_be_retried_after_crash_at_any_step(spark, tmp_path, write, expected):
    for step in count():
        table = create_table(spark, tmp_path / str(step))
        table.append(values(spark, (1, 1), (2, 2)))
        try:
            with crash_at_file_step(step):
                write(table, values(spark, (10, 1), (30, 3)), "second")
        except SimulatedCrash:
            with suppress(IncompleteWriteError):
                assert {part for _, part in rows(table.read())} >= {1, 2}
            write(table, values(spark, (10, 1), (30, 3)), "second")
            assert sorted(rows(table.read())) == expected
        else:
            assert step >= 4
            break
