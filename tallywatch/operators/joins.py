"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with many rows per key to a lookup table with few rows per key.

    Adaptive query execution splits a skewed key across tasks only when both sides come directly
    from a shuffle, and a lookup aggregated by the join keys normally does not. Rebalancing adds
    that shuffle. It also exposes the lookup's actual size, so a small one is broadcast instead.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a join side that grows with the data.

    Spark estimates size from compressed files and ignores exploded rows. An input estimated at
    a few megabytes can take hundreds once the driver has collected it for a broadcast.
    """
    return df.hint("merge")
