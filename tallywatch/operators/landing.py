"""Validate landing files and convert their lines into lake rows.

Files are processed line by line, so no file has to fit in one task. Each line has its file's
``file_path`` and ``modified_at``, the ``block`` it was read from, its ``position`` within that
block, and its text in ``line``, which is null if the file could not be read.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.times import ceil_time, parse_instant
from tallywatch.operators.messages import parse_transactions
from tallywatch.session import materialize

SUFFIX = ".jsonl"

# How long a file must remain unmodified before loading, and how often the folder is polled.
SETTLE_TIME = timedelta(seconds=10)
POLL_INTERVAL = timedelta(seconds=30)

IGNORED = "ignored"
WAITING = "waiting"
EMPTY = "empty"
FAILED = "failed"
LOADED = "loaded"

FILE_KEYS = ("file_path", "modified_at")


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Split each file's contents in ``file_text`` into one row per line."""
    return files.select(
        *FILE_KEYS,
        F.lit(0).alias("block"),
        F.posexplode(F.split("file_text", r"\r?\n")).alias("position", "line"),
    )


def is_landing_file() -> Column:
    """Return whether ``file_path`` is a JSON Lines file at the top level of the folder."""
    return ~F.col("file_path").contains("/") & F.col("file_path").endswith(SUFFIX)


def is_settled(as_of: datetime | None, settle_time: timedelta = SETTLE_TIME) -> Column:
    """Return whether the file has been unmodified for ``settle_time`` at ``as_of``.

    Always true if ``as_of`` is None.
    """
    return (
        F.lit(True)
        if as_of is None
        else F.col("modified_at") <= F.lit(as_of - settle_time)
    )


def first_poll_after_settling() -> Column:
    """Return the time of the first clock-aligned poll at which the file is settled."""
    return ceil_time(F.col("modified_at") + SETTLE_TIME, POLL_INTERVAL)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its transaction fields and ``is_blank``, ``is_bad`` and ``is_lost``."""
    is_blank = F.trim("line") == ""
    flags = {
        "is_blank": is_blank,
        "is_bad": F.col("problem").isNotNull() & ~is_blank,
        "is_lost": F.col("line").isNull(),
    }
    return parse_transactions(lines, "line").withColumns(flags).drop("line", "problem")


def audit_files(parsed_lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each file's load ``status`` at ``as_of``, ``rows_loaded`` and ``first_bad_line``.

    A single invalid or unreadable line fails the whole file. Line numbers are 1-based and include
    blank lines.
    """
    block_stats = parsed_lines.groupBy(*FILE_KEYS, "block").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("is_blank")).alias("rows"),
        F.max("is_lost").alias("is_lost"),
        (
            F.min(F.when(F.col("is_bad"), F.col("position"))) - F.min("position") + 1
        ).alias("bad"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*FILE_KEYS).orderBy("block")
    )
    file_stats = (
        block_stats.withColumn("bad", cumulative_lines - F.col("lines") + F.col("bad"))
        .groupBy(*FILE_KEYS)
        .agg(
            F.sum("rows").alias("rows"),
            F.min("bad").alias("bad"),
            F.max("is_lost").alias("lost"),
        )
    )
    status = (
        F.when(~is_landing_file(), IGNORED)
        .when(~is_settled(as_of), WAITING)
        .when(F.col("bad").isNotNull() | F.col("lost"), FAILED)
        .when(F.col("rows") == 0, EMPTY)
        .otherwise(LOADED)
    )
    return file_stats.select(
        *FILE_KEYS,
        status.alias("status"),
        F.when(status == LOADED, F.col("rows")).otherwise(0).alias("rows_loaded"),
        F.when(status == FAILED, F.col("bad")).alias("first_bad_line"),
    )


def get_loadable_rows(
    parsed_lines: DataFrame, audit: DataFrame, ingested_at: Column
) -> DataFrame:
    """Return the non-blank lines of loadable files, adding ``event_time`` and ``ingested_at``.

    Uses an anti join because there are far fewer excluded files than loadable ones.
    """
    excluded_files = audit.filter(F.col("status") != LOADED).select(*FILE_KEYS)
    return (
        parsed_lines.filter(~F.col("is_blank"))
        .join(excluded_files, list(FILE_KEYS), "left_anti")
        .withColumns(
            {"event_time": parse_instant("timestamp"), "ingested_at": ingested_at}
        )
    )


def filter_new_transactions(
    incoming_rows: DataFrame, lake_rows: DataFrame
) -> DataFrame:
    """Deduplicate ``get_loadable_rows`` output by transaction id and drop ids already in the lake.

    Keeps the first line for each id. Materializing the deduplicated rows first gives Spark their
    size, so a small batch can be joined without shuffling the lake.
    """
    sort_cols = ("modified_at", "file_path", "block", "position")
    fields = (
        "account_id",
        "amount",
        "currency",
        "merchant_category",
        "event_time",
        "ingested_at",
    )
    deduped = materialize(
        incoming_rows.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(F.struct(*sort_cols, *fields)).alias("first"))
    )
    existing = (
        lake_rows.select("transaction_id")
        .distinct()
        .join(deduped, "transaction_id", "left_semi")
    )
    return deduped.join(existing, "transaction_id", "left_anti").select(
        "transaction_id", "first.*"
    )
