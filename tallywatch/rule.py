"""The alert rule: a spending threshold per account and tumbling window."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column

from tallywatch.functions.columns import ColumnOrName, to_column
from tallywatch.functions.times import floor_time


@dataclass(frozen=True)
class Rule:
    """Triggers an alert when an account's total in one window is strictly above the threshold.

    Windows are tumbling and epoch-aligned, with an inclusive start and an exclusive end.
    """

    threshold: float = 10_000.0
    window: timedelta = timedelta(minutes=1)

    def __post_init__(self) -> None:
        if self.window <= timedelta(0):
            raise ValueError(
                f"the window must have a positive length, not {self.window}"
            )

    def window_start(self, timestamp: ColumnOrName) -> Column:
        """Return the start of the window containing ``timestamp``."""
        return floor_time(timestamp, self.window)

    def exceeded_by(self, total: ColumnOrName) -> Column:
        """Return whether ``total``, already rounded to cents, exceeds the threshold."""
        return to_column(total) > self.threshold


STANDARD_RULE = Rule()
