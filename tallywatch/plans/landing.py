"""Lake ingestion from a landing zone export, which has one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch import schemas
from tallywatch.jobs.lake_loading import merge_into_lake
from tallywatch.operators.bounds import latest
from tallywatch.operators.lake_health import volume_aggregates
from tallywatch.operators.landing import (
    audit_files,
    first_poll_after_settling,
    parse_lines,
    explode_file_lines,
)
from tallywatch.plans.common_sql import LANDED_LINES_CTE
from tallywatch.session import new_work_dir
from tallywatch.sources.exports import read_export
from tallywatch.sources.lake import Lake, ingest_hour
from tallywatch.sources.tables import FolderTable
from tallywatch.streaming.lake_loader import start_lake_loader
from tallywatch.streaming.replay import Replay, split_points_by_size


def landing_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's load status as of the latest modification time in the export."""
    files = read_export(spark, data_dir, "landing_files")
    audit = audit_files(
        parse_lines(_repartition_lines(files)), as_of=latest(files, "modified_at")
    )
    table = FolderTable(spark, new_work_dir(spark, "load-audit"), audit.schema)
    table.append(audit)
    return table.read().drop("modified_at")


LOAD_AUDIT_SQL = f"""
WITH {LANDED_LINES_CTE},
files AS (
    SELECT file_path, count(line_no) AS filled, min(line_no) FILTER (NOT well_formed) AS bad,
           CASE WHEN contains(file_path, '/') OR NOT ends_with(file_path, '.jsonl') THEN 'ignored'
                WHEN modified_at > max(modified_at) OVER () - INTERVAL 10 SECOND THEN 'waiting'
                WHEN filled = 0 THEN 'empty'
                WHEN bad IS NOT NULL THEN 'failed'
                ELSE 'loaded' END AS status
    FROM landing_files LEFT JOIN lines USING (file_path, modified_at)
    GROUP BY file_path, modified_at)
SELECT file_path, status, if(status = 'loaded', filled, 0) AS rows_loaded,
       if(status = 'failed', bad, NULL) AS first_bad_line
FROM files
"""


def watch_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into the lake across restarts and summarize each ingestion hour."""
    raw_lines = explode_file_lines(read_export(spark, data_dir, "landing_files"))
    work_dir = new_work_dir(spark, "watcher")
    replay = Replay(
        raw_lines,
        "modified_at",
        split_points_by_size(raw_lines, "modified_at", 3),
        f"{work_dir}/files",
    )
    lake = Lake(spark, f"{work_dir}/lake")
    audit = FolderTable(spark, f"{work_dir}/load_audit")
    lines = replay.log.stream()
    polled_at = first_poll_after_settling()
    replay.run(
        lambda: start_lake_loader(
            lines, lake, audit, f"{work_dir}/checkpoint", polled_at
        )
    )
    source_files = F.count_distinct("file_path").alias("source_files")
    return lake.read().groupBy(ingest_hour()).agg(source_files, *volume_aggregates())


WATCHED_HOURS_SQL = f"""
WITH {LANDED_LINES_CTE}
SELECT strftime(time_bucket(INTERVAL 30 SECOND,
                            modified_at + INTERVAL 40 SECOND - INTERVAL 1 MICROSECOND),
                '%Y/%m/%d/%H') AS ingest_hour,
       count(DISTINCT file_path) AS source_files, count(*) AS row_count,
       coalesce(sum(amount), 0) AS amount_sum
FROM loadable GROUP BY ALL
"""


def merge_landing_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new landing zone transactions into a copy of the lake and return its rows.

    The merge runs twice to exercise idempotency.
    """
    work_dir = new_work_dir(spark, "merge")
    lake = Lake(spark, f"{work_dir}/lake")
    lake.append(read_export(spark, data_dir, "lake_transactions"))
    lines = _repartition_lines(read_export(spark, data_dir, "landing_files"))
    bad_files = FolderTable(spark, f"{work_dir}/bad_files")
    missing_id_lines = FolderTable(spark, f"{work_dir}/anonymous_lines")
    for _ in range(2):
        merge_into_lake(lines, lake, bad_files, missing_id_lines, commit="export")
    is_new = F.col("file_path").isNotNull().alias("is_new")
    return lake.read().select(*schemas.LAKE_TRANSACTION.names, is_new)


MERGED_LAKE_SQL = f"""
WITH {LANDED_LINES_CTE}
SELECT *, false AS is_new FROM lake_transactions
UNION ALL
SELECT transaction_id, account_id, amount, currency, merchant_category, event_time, modified_at,
       true
FROM loadable ANTI JOIN lake_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY modified_at, file_path, line_no) = 1
"""


def _repartition_lines(files: DataFrame) -> DataFrame:
    """Explode files into lines and rebalance so that one task does not parse an entire file."""
    return explode_file_lines(files).hint("rebalance")
