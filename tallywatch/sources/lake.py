"""The data lake: all transactions, stored as Parquet and partitioned by UTC ingestion hour."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallywatch import schemas
from tallywatch.sources.tables import Validator, FolderTable

# Partition columns and their formats, zero-padded so that directory names sort chronologically.
_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}

LAKE_ROW_SCHEMA = schemas.table(schemas.LAKE_TRANSACTION, file_path=StringType())


def ingest_hour() -> Column:
    """Return a lake row's partition, formatted as ``yyyy/MM/dd/HH``."""
    return F.concat_ws("/", *_PARTITION_FORMATS).alias("ingest_hour")


def hour_folder(hour: str) -> str:
    """Convert a ``yyyy/MM/dd/HH`` hour to its Hive-style partition path."""
    return "/".join(map("=".join, zip(_PARTITION_FORMATS, hour.split("/"))))


def with_partition_columns(transactions: DataFrame) -> DataFrame:
    """Select the lake's data and partition columns. ``file_path`` is the landing file, if known."""
    if "file_path" not in transactions.columns:
        transactions = transactions.withColumn("file_path", F.lit(None).cast("string"))
    partition_cols = (
        F.date_format("ingested_at", fmt).alias(name)
        for name, fmt in _PARTITION_FORMATS.items()
    )
    return transactions.select(*LAKE_ROW_SCHEMA.names, *partition_cols)


class Lake(FolderTable):
    """A data lake at any path Spark can write to, partitioned as ``year=/month=/day=/hour=``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = schemas.table(
            LAKE_ROW_SCHEMA, **dict.fromkeys(_PARTITION_FORMATS, StringType())
        )
        super().__init__(spark, path, schema, list(_PARTITION_FORMATS))

    def append(
        self, df: DataFrame, commit: str | None = None, check: Validator | None = None
    ) -> None:
        """Append transactions to the partitions for their ``ingested_at`` hours."""
        super().append(with_partition_columns(df), commit, check)

    def read_hours(self, start: datetime, end: datetime) -> DataFrame:
        """Read the partitions from the hour of ``start`` to the hour of ``end``, inclusive.

        Days outside the range are never listed, and other hours are pruned before the scan.
        """
        start = start.astimezone(UTC)
        end = end.astimezone(UTC)
        days = map(datetime.fromordinal, range(start.toordinal(), end.toordinal() + 1))
        df = self.read_folders(f"{day:year=%Y/month=%m/day=%d}" for day in days)
        return df.filter(
            ingest_hour().between(f"{start:%Y/%m/%d/%H}", f"{end:%Y/%m/%d/%H}")
        )

    def inventory(self) -> DataFrame:
        """Return ``file_count`` and ``byte_count`` per ``ingest_hour`` without opening files."""
        self.files.make_folder(self.path)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        partition_cols = (
            F.regexp_extract("path", rf".*/{name}=([^/]+)/", 1)
            for name in _PARTITION_FORMATS
        )
        return (
            reader.load(self.path)
            .groupBy(F.concat_ws("/", *partition_cols).alias("ingest_hour"))
            .agg(F.count("*").alias("file_count"), F.sum("length").alias("byte_count"))
        )
