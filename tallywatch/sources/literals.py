"""DataFrames built from literals in the query plan, with no data transfer from Python."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.functions.times import HOUR, floor_time


def typed_values(schema: StructType, values: Mapping[str, object]) -> list[Column]:
    """Return a typed literal from ``values`` for each field of ``schema``, or null if missing."""
    return [
        F.lit(values.get(col.name)).cast(col.dataType).alias(col.name) for col in schema
    ]


def single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Return a single-row DataFrame of the given column expressions."""
    return spark.range(1, numPartitions=1).select(*columns)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return single_row_df(spark, *typed_values(schema, {})).limit(0)


def hours_between(spark: SparkSession, start: Column, end: Column) -> DataFrame:
    """Return each ``hour_start`` from the hour of ``start`` to the hour of ``end``, inclusive."""
    hours = F.sequence(floor_time(start, HOUR), end, F.lit(HOUR))
    return single_row_df(spark, F.explode(hours).alias("hour_start"))
