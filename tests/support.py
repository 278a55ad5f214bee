"""Test data builders and assertion helpers."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch import schemas
from tallywatch.sources.exports import TABLE_SCHEMAS

START = datetime(2026, 2, 21, 10, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def round_money(amount: float) -> float:
    return math.floor(100 * amount + 0.5) / 100


def lake_row(
    amount: float | None, seconds: float = 0, account: str | None = "A", **other
) -> dict:
    return {
        "account_id": account,
        "amount": amount,
        "currency": "MYR",
        "merchant_category": "dining",
        "event_time": at(seconds),
        "ingested_at": at(seconds),
    } | other


def alert(
    alert_id: int, seconds: float, total: str = "12000", account: str = "A", **other
) -> dict:
    """Build a stored alert detected at ``seconds``, covering the previous full minute."""
    window_end = at(seconds).replace(second=0, microsecond=0)
    return {
        "id": alert_id,
        "account_id": account,
        "total_amount": Decimal(total),
        "transaction_count": 2,
        "window_start": window_end - timedelta(minutes=1),
        "window_end": window_end,
        "detected_at": at(seconds),
    } | other


def message(amount: object, account: object = "A", **other) -> str:
    return json.dumps({"account_id": account, "amount": amount} | other)


def record(
    offset: int, seconds: float, payload: str | bytes | None, partition: int = 0
) -> dict:
    return {
        "partition_no": partition,
        "record_offset": offset,
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "arrived_at": at(seconds),
    }


def make_df(spark: SparkSession, schema: StructType, data: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from row dicts, filling missing columns with null."""
    table = pa.Table.from_pylist(list(data), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def make_lake_df(spark: SparkSession, data: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.LAKE_TRANSACTION, data)


def make_alerts_df(spark: SparkSession, data: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.STORED_ALERT, data)


def make_records_df(spark: SparkSession, data: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.TOPIC_RECORD, data)


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet export with timezone-naive timestamps. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        utc_schema = to_arrow_schema(schema)
        naive_schema = to_arrow_schema(schema, timestamp_utc=False)
        table = pa.Table.from_pylist(tables.get(name, []), utc_schema).cast(
            naive_schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an export and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, [tuple(map(_in_utc, row)) for row in result.fetchall()]


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    return run_sql(query, data_dir)[1]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def _in_utc(value: object) -> object:
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-12, abs=1e-8) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> tuple:
    numeric_types = (int, float)
    non_numeric_key = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, numeric_types)
    ]
    return non_numeric_key, [
        round(value, 4) for value in row if isinstance(value, numeric_types)
    ]
