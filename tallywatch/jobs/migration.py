"""Migration of a legacy lake with plain ``yyyy/MM/dd/HH`` folders and per-file inferred schemas."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch import schemas
from tallywatch.functions.times import parse_instant
from tallywatch.operators.bounds import pack_key_ranges
from tallywatch.session import interim_scope, materialize, setting
from tallywatch.sources import remote
from tallywatch.sources.files import HadoopFileSystem
from tallywatch.sources.lake import Lake, ingest_hour
from tallywatch.sources.literals import typed_values

_LEGACY_FILE_PATTERN = r"(transactions/(\d{4}/\d\d/\d\d/\d\d)/[^/]+)$"

# Limits both the file list collected to the driver and the work lost on failure.
_FILES_PER_COMMIT = 100_000


class MigrationError(RuntimeError):
    """Raised when a migrated hourly partition's row count does not match the source."""


def migrate(legacy_path: str, lake: Lake) -> None:
    """Copy every hour under ``legacy_path/transactions`` into ``lake``, casting to its schema.

    Executors read the Parquet footers, and files with the same schema are scanned together. Each
    row's ingestion time is the start of its folder's hour, and ``file_path`` records its source.
    Files already migrated are skipped, so the job is idempotent. New files become visible only
    after each hour's row count has been validated. The legacy lake is never modified.
    """
    spark = lake.spark
    source_dir = f"{legacy_path}/transactions"
    lake.create()
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listing = reader.load(source_dir, pathGlobFilter="*.parquet").select(
        *_parse_legacy_path(F.col("path"))
    )
    migrated_files = lake.read().select("file_path").distinct()
    pending_files = listing.where("file_path != ''").join(
        migrated_files, "file_path", "left_anti"
    )
    with interim_scope(spark):
        footers = remote.read_parquet_footers(
            pending_files,
            HadoopFileSystem(spark, legacy_path).executor_uri(legacy_path),
        )
        files = materialize(
            footers.select("schema", "rows", *_parse_legacy_path(F.col("file_path")))
        )
        for hour_range in pack_key_ranges(
            files.groupBy("old_hour").count(), _FILES_PER_COMMIT
        ):
            _copy_files(
                files.where(F.col("old_hour").between(*hour_range)), legacy_path, lake
            )


def _parse_legacy_path(path: Column) -> list[Column]:
    return [
        F.regexp_extract(path, _LEGACY_FILE_PATTERN, 1).alias("file_path"),
        F.regexp_extract(path, _LEGACY_FILE_PATTERN, 2).alias("old_hour"),
    ]


def _copy_files(files: DataFrame, legacy_path: str, lake: Lake) -> None:
    def validate_row_counts(written: DataFrame) -> None:
        count_deltas = written.select(ingest_hour(), F.lit(1).alias("rows"))
        count_deltas = count_deltas.union(files.select("old_hour", -F.col("rows")))
        if (
            mismatch := count_deltas.groupBy("ingest_hour")
            .sum("rows")
            .where("`sum(rows)` != 0")
            .first()
        ):
            raise MigrationError(
                f"hour {mismatch.ingest_hour} would not keep its number of rows"
            )

    schema_groups = files.groupBy("schema").agg(F.collect_list("file_path")).collect()
    # pandas writes nanosecond timestamps, which Spark can only read as longs.
    with setting(lake.spark, "spark.sql.legacy.parquet.nanosAsLong", "true"):
        scans = (
            lake.spark.read.parquet(*(f"{legacy_path}/{p}" for p in paths))
            for _, paths in schema_groups
        )
        lake.append(
            reduce(DataFrame.union, map(_conformed, scans)), check=validate_row_counts
        )


def _conformed(old: DataFrame) -> DataFrame:
    """Conform rows of one legacy schema to the lake schema, filling missing columns with null."""
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    file_path, hour = _parse_legacy_path(F.url_decode(uri))
    columns = {
        name: old[name]
        for name in schemas.LAKE_TRANSACTION.names
        if name in old.columns
    }
    columns |= {
        "event_time": _parse_event_time(old),
        "ingested_at": F.to_timestamp(hour, "yyyy/MM/dd/HH"),
    }
    return old.select(*typed_values(schemas.LAKE_TRANSACTION, columns), file_path)


def _parse_event_time(old: DataFrame) -> Column | None:
    match dict(old.dtypes).get("timestamp"):
        case None:
            return None
        case "string":
            return parse_instant("timestamp")
        case "int" | "bigint":
            return F.timestamp_micros(F.expr("`timestamp` div 1000"))
        case _:
            return F.col("timestamp")
