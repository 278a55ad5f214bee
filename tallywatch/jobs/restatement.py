"""Maintain window totals incrementally and log restatements caused by late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from tallywatch import schemas
from tallywatch.functions.money import round_money
from tallywatch.operators.detection import WINDOW_KEYS, assign_windows
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.session import cached, new_work_dir
from tallywatch.sources.tables import FolderTable

_WINDOW_KEY_SCHEMA = schemas.table(
    account_id=StringType(), window_start=TimestampType()
)
_WINDOW_SUMS_SCHEMA = schemas.table(
    _WINDOW_KEY_SCHEMA,
    amount_sum=DoubleType(),
    row_count=LongType(),
    window_date=DateType(),
)
_RESTATEMENT_SCHEMA = schemas.table(
    _WINDOW_KEY_SCHEMA,
    load_date=DateType(),
    added_rows=LongType(),
    old_total=DoubleType(),
    new_total=DoubleType(),
    effect=StringType(),
)


class WindowLedger:
    """Running sums per account and window, partitioned by window date, with a restatement log.

    Sums are stored unrounded so that incremental updates match a full recomputation.
    """

    def __init__(
        self, spark: SparkSession, home: str, rule: Rule = STANDARD_RULE
    ) -> None:
        self._rule = rule
        self._sums = FolderTable(
            spark, f"{home}/window_sums", _WINDOW_SUMS_SCHEMA, ["window_date"]
        )
        self._restatements = FolderTable(
            spark, f"{home}/restatements", _RESTATEMENT_SCHEMA
        )

    def load(self, transactions: DataFrame) -> None:
        """Merge complete ``ingested_at`` days in chronological order, skipping days already merged."""
        spark = transactions.sparkSession
        staging_schema = schemas.table(_WINDOW_SUMS_SCHEMA, load_date=DateType())
        staging_table = FolderTable(
            spark, new_work_dir(spark, "daily-loads"), staging_schema, ["load_date"]
        )
        staging_table.append(
            assign_windows(transactions, self._rule)
            .groupBy(*WINDOW_KEYS, F.to_date("ingested_at").alias("load_date"))
            .agg(F.sum("amount").alias("amount_sum"), F.count("*").alias("row_count"))
            .withColumn("window_date", F.to_date("window_start"))
        )
        for partition in staging_table.partitions():
            if not self._sums.holds(partition):
                self._merge(staging_table.read_folders([partition]), commit=partition)
        staging_table.files.delete(staging_table.path)

    def totals(self) -> DataFrame:
        """Return the current ``total_amount`` and ``transaction_count`` of each window."""
        return self._sums.read().select(
            *WINDOW_KEYS,
            round_money("amount_sum").alias("total_amount"),
            F.col("row_count").cast("int").alias("transaction_count"),
        )

    def restatements(self) -> DataFrame:
        """Return every change made to a window by a later day's load, with its ``effect`` on the alert."""
        return self._restatements.read()

    def _merge(self, updates_df: DataFrame, commit: str) -> None:
        is_new = F.col("load_date").isNotNull()
        union_df = updates_df.unionByName(
            self._sums.read_partitions_of(updates_df), allowMissingColumns=True
        )
        merged_df = union_df.groupBy(*WINDOW_KEYS, "window_date").agg(
            F.sum("amount_sum").alias("amount_sum"),
            F.sum("row_count").alias("row_count"),
            F.max("load_date").alias("load_date"),
            F.sum(F.when(is_new, F.col("row_count"))).alias("added_rows"),
            round_money(F.sum(F.when(~is_new, F.col("amount_sum")))).alias("old_total"),
            round_money(F.sum("amount_sum")).alias("new_total"),
        )
        was_alerting = self._rule.exceeded_by("old_total")
        is_alerting = self._rule.exceeded_by("new_total")
        effect = (
            F.when(was_alerting & is_alerting, "revised")
            .when(was_alerting, "withdrawn")
            .when(is_alerting, "raised")
            .otherwise("none")
        )
        with cached(merged_df):
            # Write the log first: the old totals cannot be read once the sums are overwritten.
            late_df = merged_df.filter(F.col("load_date") > F.col("window_date"))
            restatements_df = late_df.withColumn("effect", effect).select(
                *_RESTATEMENT_SCHEMA.names
            )
            self._restatements.append(restatements_df, commit)
            self._sums.replace_partitions(
                self._sums.sized(merged_df.select(*_WINDOW_SUMS_SCHEMA.names)), commit
            )
