"""Small general-purpose column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however many downstream filters reference it.

    Catalyst inlines an expression into each filter it pushes down, which repeats expensive work
    such as JSON parsing. Wrapping the expression in a generator blocks that predicate pushdown.
    """
    return F.explode(F.array(expr))


def signed_log(col: ColumnOrName) -> Column:
    """Apply the symmetric log transform ``sign(x) * log2(1 + abs(x))``."""
    number = to_column(col).cast("double")
    return F.signum(number) * F.log2(1 + F.abs(number))


def magnitude_bucket(col: ColumnOrName, buckets_per_doubling: float) -> Column:
    """Return a low-cardinality, log-scale bucket index that is non-decreasing in ``col``."""
    return F.floor(signed_log(col) * buckets_per_doubling)
