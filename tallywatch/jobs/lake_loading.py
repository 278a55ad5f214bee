"""Idempotent, insert-only merge of landing file records into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.landing import (
    FAILED,
    audit_files,
    is_landing_file,
    get_loadable_rows,
    parse_lines,
    filter_new_transactions,
)
from tallywatch.session import cached, interim_scope, materialize
from tallywatch.sources.lake import LAKE_ROW_SCHEMA, Lake
from tallywatch.sources.tables import FolderTable


def merge_into_lake(
    lines: DataFrame,
    lake: Lake,
    failed_files_table: FolderTable,
    missing_id_table: FolderTable,
    commit: str | None = None,
) -> None:
    """Insert transactions that are not already in the lake, deduplicated by transaction id.

    Each new row uses its file's modification time as its ingestion time. The merge itself is
    idempotent; ``commit`` stops a rerun from quarantining failed files and rows with no id twice.
    """
    lake.create()
    with cached(parse_lines(lines.filter(is_landing_file()))) as parsed, interim_scope(
        lake.spark
    ):
        audit = materialize(audit_files(parsed))
        loadable_rows = get_loadable_rows(parsed, audit, F.col("modified_at"))
        missing_id_rows = loadable_rows.filter(F.col("transaction_id").isNull())
        failed_files_table.append(audit.filter(F.col("status") == FAILED), commit)
        missing_id_table.append(missing_id_rows.select(*LAKE_ROW_SCHEMA.names), commit)
        lake.append(filter_new_transactions(loadable_rows, lake.read()))
