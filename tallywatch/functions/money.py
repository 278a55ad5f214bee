"""Rounding and formatting of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.columns import ColumnOrName, to_column
from tallywatch.schemas import HOME_CURRENCY

# Doubles this large are already integral, and much larger ones overflow the bigint floor() returns.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def cents(amount: ColumnOrName) -> Column:
    """Convert the amount to whole cents as a double, rounding ties towards positive infinity.

    This rounds the binary value. ``F.round`` rounds the decimal representation instead, which
    turns 10000.005 into 10000.01 and would trigger a false alert.
    """
    shifted = to_column(amount) * 100.0 + 0.5
    rounded = F.floor(shifted).cast("double")
    return F.when(F.abs(shifted) < _MIN_INTEGRAL_DOUBLE, rounded).otherwise(shifted)


def round_money(amount: ColumnOrName) -> Column:
    """Round the amount to the nearest cent."""
    return cents(amount) / 100.0


def money_text(amount: ColumnOrName) -> Column:
    """The amount for display, such as ``MYR 1,234,567.80``."""
    return F.concat(F.lit(f"{HOME_CURRENCY} "), F.format_number(amount, 2))


def currency_code(currency: ColumnOrName) -> Column:
    """Normalize a currency code by trimming and uppercasing it."""
    return F.upper(F.trim(currency))
