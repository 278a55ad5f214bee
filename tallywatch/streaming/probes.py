"""Detect card testing: several small payments to verify an account, followed by a large one."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tallywatch import schemas
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.running import MIN, SUM, aggregate_time_ranges
from tallywatch.sources.tables import FolderTable
from tallywatch.streaming.carry import Step, start_with_carry

PROBED_SPEND_SCHEMA = schemas.table(
    partition_no=IntegerType(),
    record_offset=LongType(),
    account_id=StringType(),
    arrived_at=TimestampType(),
    amount=DoubleType(),
    probe_count=LongType(),
    first_probe_at=TimestampType(),
)


@dataclass(frozen=True)
class ProbeDetector:
    """Flags payments of at least ``min_spend`` that follow at least ``min_probes`` probes.

    A probe is a payment with a positive amount up to ``max_probe``. It counts if it arrived
    strictly before the large payment and within ``look_back`` of it.
    """

    max_probe: float = 5.0
    min_spend: float = 1_000.0
    min_probes: int = 3
    look_back: timedelta = timedelta(minutes=10)

    def start(
        self,
        transactions: DataFrame,
        output: FolderTable,
        checkpoint: str,
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Monitor a stream in arrival order. State holds only the probes within ``look_back``."""
        candidates = transactions.filter(self._is_probe() | self._is_spend()).select(
            "partition_no", "record_offset", "account_id", "arrived_at", "amount"
        )
        return start_with_carry(candidates, self._step, output, checkpoint, every)

    def matches(self, transactions: DataFrame) -> DataFrame:
        """Return the flagged payments in a batch, with ``probe_count`` and ``first_probe_at``."""
        large_payments = transactions.filter(self._is_spend())
        probes = transactions.filter(self._is_probe()).withColumns(
            {"probe_count": F.lit(1), "first_probe_at": F.col("arrived_at")}
        )
        probe_stats = aggregate_time_ranges(
            probes,
            large_payments,
            ["account_id"],
            "arrived_at",
            start=-self.look_back,
            length=self.look_back,
            folds={"probe_count": SUM, "first_probe_at": MIN},
        ).filter(F.col("probe_count") >= self.min_probes)
        return lookup_join(
            large_payments, probe_stats, ["account_id", "arrived_at"]
        ).select(*large_payments.columns, "probe_count", "first_probe_at")

    def _step(self, transactions: DataFrame) -> Step:
        latest_arrival = transactions.agg(F.max("arrived_at")).scalar()
        is_recent = F.col("arrived_at") >= latest_arrival - self.look_back
        return Step(
            self.matches(transactions),
            transactions.filter(self._is_probe() & is_recent),
        )

    def _is_probe(self) -> Column:
        return (
            (F.col("amount") > 0)
            & (F.col("amount") <= self.max_probe)
            & ~self._is_spend()
        )

    def _is_spend(self) -> Column:
        return F.col("amount") >= self.min_spend
