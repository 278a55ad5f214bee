"""Allocate each source's blocks to output shards with a multivariate-hypergeometric splitting tree.

Each tree node covers a range of shards and holds a block count per source. Its left child gets
exactly the number of blocks its shards need, sampled without replacement, and its right child gets
the rest. The result is equivalent to shuffling all blocks and splitting them into equal shards,
but only counts are processed, and every source's quota is met exactly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.rows import uniform

# Beyond this many standard deviations from the mean, probabilities are below double precision.
_MAX_STDDEVS = 9
_LEVELS_PER_STAGE = 6


def allocate_blocks(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``source``'s ``quota`` of blocks across ``num_shards`` equally sized shards.

    Returns a range of the source's draws per ``shard`` and ``source``, starting at ``first_draw``
    with length ``blocks``. A source's ranges are disjoint and cover its quota. Each node is one row
    with an entry per source, which scales to roughly ten thousand sources.
    """
    allocation = _allocation_struct(
        F.col("source"), F.lit(0).cast("long"), F.col("quota").cast("long")
    )
    nodes = quotas.filter("quota > 0").agg(
        F.lit(0).alias("shard"),
        F.lit(num_shards).alias("shards"),
        F.sort_array(F.collect_list(allocation)).alias("holdings"),
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(1 << level, 4096), "shard")
    return nodes.select("shard", F.inline("holdings"))


def hypergeometric(
    population: Column, successes: Column, draws: Column, salt: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement from ``population``.

    Iterates over the outcomes using the ratio of successive probabilities and selects one by
    weighted reservoir sampling. The result is deterministic for a given ``salt``.
    """
    size = F.greatest(population, F.lit(1))
    mean = draws * (successes / size)
    margin = _MAX_STDDEVS * (
        1 + F.sqrt(mean * (1 - successes / size) * (1 - draws / size))
    )
    lower = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - margin))
    upper = F.least(draws, successes, F.ceil(mean + margin))

    def make_state(weight: Column, total: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total.alias("total"), choice.alias("choice")
        )

    def step(acc: Column, k: Column) -> Column:
        ratio = (
            (successes - k + 1)
            / k
            * ((draws - k + 1) / (population - successes - draws + k))
        )
        weight = acc["weight"] * ratio
        total = acc["total"] + weight
        is_selected = uniform(salt, k) * total < weight
        return make_state(
            weight, total, F.when(is_selected, k).otherwise(acc["choice"])
        )

    state = F.aggregate(
        F.sequence(lower + 1, upper), make_state(F.lit(1.0), F.lit(1.0), lower), step
    )
    return F.when(upper > lower, state["choice"]).otherwise(lower)


def _multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, salt: Column
) -> Column:
    """Sample a count for each category in turn from the remaining population and draws."""

    def make_state(population: Column, draws: Column, samples: Column) -> Column:
        return F.struct(
            population.alias("pool"), draws.alias("drawn"), samples.alias("taken")
        )

    def step(acc: Column, count: Column) -> Column:
        def update_state(sampled_count: Column) -> Column:
            samples = F.array_append(acc["taken"], sampled_count)
            return make_state(
                acc["pool"] - count, acc["drawn"] - sampled_count, samples
            )

        sample = hypergeometric(
            acc["pool"], count, acc["drawn"], F.xxhash64(salt, acc["pool"])
        )
        return F.transform(F.array(sample), update_state)[0]

    return F.aggregate(
        counts, make_state(population, draws, F.array().cast("array<long>")), step
    )["taken"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node in two. A single-shard node passes through unchanged as its right child."""
    total = F.aggregate(
        "holdings.blocks", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    half = F.shiftright("shards", 1)
    salt = F.xxhash64(F.lit(seed), "shard", "shards")
    with_totals = nodes.withColumns({"total": total, "half": half})
    left_blocks = F.expr("total * half div shards")
    counts = F.col("holdings.blocks")
    left_counts = _multivariate_hypergeometric(
        counts, F.col("total"), left_blocks, salt
    )

    def make_child(
        shard: Column, shards: Column, allocate: Callable[[Column, Column], Column]
    ) -> Column:
        allocations = F.filter(
            F.zip_with("holdings", "left", allocate), lambda a: a["blocks"] > 0
        )
        return F.struct(
            shard.alias("shard"), shards.alias("shards"), allocations.alias("holdings")
        )

    left = make_child(
        F.col("shard"),
        F.col("half"),
        lambda a, n: _allocation_struct(a["source"], a["first_draw"], n),
    )
    right = make_child(
        F.col("shard") + F.col("half"),
        F.col("shards") - F.col("half"),
        lambda a, n: _allocation_struct(
            a["source"], a["first_draw"] + n, a["blocks"] - n
        ),
    )
    children = with_totals.withColumn("left", left_counts).select(
        F.inline(F.array(left, right))
    )
    return children.filter(F.size("holdings") > 0)


def _allocation_struct(source: Column, first_draw: Column, blocks: Column) -> Column:
    return F.struct(
        source.alias("source"), first_draw.alias("first_draw"), blocks.alias("blocks")
    )
