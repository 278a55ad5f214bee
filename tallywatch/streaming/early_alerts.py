"""Alert on the first record that takes a window's running total over the threshold."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampType

from tallywatch import schemas
from tallywatch.functions.money import round_money
from tallywatch.functions.times import SECOND, floor_time, floor_to_multiple
from tallywatch.operators.detection import WINDOW_KEYS
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.running import SUM, with_running_aggregates
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.session import materialize
from tallywatch.sources.tables import FolderTable
from tallywatch.streaming.carry import Step, start_with_carry

EARLY_ALERT_SCHEMA = schemas.table(
    account_id=StringType(),
    window_start=TimestampType(),
    fired_at=TimestampType(),
    transaction_id=StringType(),
    running_total=DoubleType(),
    transaction_count=IntegerType(),
)

_RECORD_ORDER = ("arrived_at", "partition_no", "record_offset")
_OFFSETS_PER_SLICE = 100_000


def start_early_alerts(
    transactions: DataFrame,
    output: FolderTable,
    checkpoint: str,
    rule: Rule = STANDARD_RULE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Alert in the micro-batch in which an arrival window's running total exceeds the threshold.

    Each window fires at most once. Later refunds neither retract the alert nor allow a second one.
    """
    entries = transactions.select(
        "account_id",
        rule.window_start("arrived_at").alias("window_start"),
        *_RECORD_ORDER,
        "transaction_id",
        "amount",
        F.lit(1).cast("bigint").alias("records"),
        F.lit(False).alias("fired"),
    )
    return start_with_carry(
        entries, partial(_emit_early_alerts, rule=rule), output, checkpoint, every
    )


def _emit_early_alerts(entries: DataFrame, rule: Rule) -> Step:
    """Compute the alerts and updated state for one micro-batch.

    Each open window is kept in state as one aggregated row that sorts before its new records.
    """
    # A one-cent tolerance covers any rounding error.
    may_exceed = rule.exceeded_by(
        F.sum(F.greatest("amount", F.lit(0.0))) + 0.01
    ) & ~F.max("fired")
    candidates = (
        entries.groupBy(*WINDOW_KEYS)
        .agg(may_exceed.alias("could_tip"))
        .filter("could_tip")
    )
    # With processing time, all rows in a micro-batch share a timestamp, so also bucket by offset.
    offset_bucket = floor_to_multiple(F.col("record_offset"), _OFFSETS_PER_SLICE)
    slice_key = F.struct("arrived_at", "partition_no", offset_bucket)
    running_totals = with_running_aggregates(
        materialize(lookup_join(entries, candidates, WINDOW_KEYS, "left_semi")),
        WINDOW_KEYS,
        _RECORD_ORDER,
        [floor_time("arrived_at", SECOND), slice_key],
        {"amount": SUM, "records": SUM},
    )
    alerts = materialize(
        running_totals.filter(rule.exceeded_by(round_money("amount")))
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.min(
                F.struct(*_RECORD_ORDER, "transaction_id", "amount", "records")
            ).alias("first")
        )
        .select(
            *WINDOW_KEYS,
            F.col("first.arrived_at").alias("fired_at"),
            "first.transaction_id",
            round_money("first.amount").alias("running_total"),
            F.col("first.records").cast("int").alias("transaction_count"),
        )
    )

    fired_windows = alerts.select(*WINDOW_KEYS, F.lit(True).alias("fired"))
    open_windows = (
        entries.unionByName(fired_windows, allowMissingColumns=True)
        .filter(F.col("window_start") == entries.agg(F.max("window_start")).scalar())
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.col("window_start").alias("arrived_at"),
            F.sum("amount").alias("amount"),
            F.sum("records").alias("records"),
            F.max("fired").alias("fired"),
        )
    )
    return Step(alerts, open_windows)
