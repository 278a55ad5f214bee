"""Mix sources by target weight into shuffled shards of equal size.

Each source's documents are concatenated in random order into a logical word stream, which repeats
if the source is read for more than one epoch. The stream is split into blocks, and the source's
target determines its block quota. ``shard_tree`` distributes the quotas across shards; each shard
takes a disjoint subset of the permuted blocks and shuffles their documents locally. Everything uses
DataFrame expressions, and document text is moved only when the final mix is read.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.llm.rows import (
    WHITESPACE,
    to_keyed_rows,
    row_key,
    uniform,
    sanitize_text,
)
from tallywatch.llm.shard_tree import allocate_blocks
from tallywatch.operators.joins import lookup_join
from tallywatch.session import materialize

_DOCS_PER_RANGE = 100_000
_MIN_RANGES = 256
# A document is long if it has over 1/N of its source's words, so a source has fewer than N of them.
_LONG_DOC_DIVISOR = 256
# A prime larger than any quota, so that multiplying by it permutes a source's block numbers.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget and shard layout settings for a mix."""

    budget: float = 1.0
    """Size of the mix, as a multiple of the input's total word count."""
    max_epochs: float = 3.0
    """Maximum number of passes over a source."""
    block_words: int = 4096
    shard_words: int = 16 << 20
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampled documents and shard assignments of a mix."""

    docs: DataFrame
    placed: DataFrame
    """Each document's ``key``, ``source``, ``size``, ``start`` word offset, and source totals."""
    draws: DataFrame
    """One row per sampled document copy: the ``placed`` columns plus ``epoch`` and ``shard``."""

    def usage(self) -> DataFrame:
        """Return usage per input row: ``doc_id``, ``size``, ``source_size``, ``target``, the
        sampled word count ``taken``, ``source``, and the ``shards`` its copies are assigned to.
        """
        join_keys = ["source", "start", "size"]
        doc_shards_df = self.draws.groupBy(*join_keys).agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        return self.placed.join(doc_shards_df, join_keys, "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            F.col("source.name").alias("source"),
            shards.alias("shards"),
        )

    def documents(self, with_layout: bool = False) -> DataFrame:
        """Return the mix with the input's columns, grouped by shard and shuffled within each.

        ``with_layout`` adds each row's ``shard``, its ``position`` in the shard, and its ``epoch``.
        """
        unique_docs_df = to_keyed_rows(self.docs, _doc_key()).dropDuplicates(["key"])
        shard_window = Window.partitionBy("shard").orderBy(
            "lot", "source", "start", "epoch"
        )
        mixed_df = unique_docs_df.join(self.draws, "key").repartition("shard")
        if not with_layout:
            return mixed_df.sortWithinPartitions("shard", "lot").select("row.*")
        row = (
            F.col("row")
            .withField("shard", F.col("shard"))
            .withField("position", F.row_number().over(shard_window) - 1)
            .withField("epoch", F.col("epoch"))
        )
        return mixed_df.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` that samples each ``source`` in proportion to its ``weight``.

    Sizes are counted in words separated by ASCII whitespace. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed by weight. Documents are never
    split, so a source deviates from its target by at most half a document, or half a short
    document when the short ones can compensate for the long ones. Within a source, per-document
    copy counts differ by at most one. The mix is deterministic for a given input and seed.

    A null source is treated like any other. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Null and empty texts have size 0 and are never
    sampled. Duplicate rows count as separate documents.
    """
    word_count = F.regexp_count(sanitize_text(), F.lit(f"[^{WHITESPACE}]+")).cast(
        "long"
    )
    doc_sizes_df = materialize(
        docs.select(
            _doc_key().alias("key"), _source_join_key(), word_count.alias("size")
        )
    )
    targets_df = materialize(_allocate_targets(doc_sizes_df, weights, config))
    num_docs, target_words = targets_df.agg(F.sum("documents"), F.sum("target")).first()

    randomized_df = doc_sizes_df.withColumn(
        "spot", uniform(F.lit(config.seed), F.col("key"))
    )
    offsets_df = _assign_word_offsets(
        randomized_df,
        materialize(_sample_long_docs(randomized_df, targets_df)),
        num_docs or 0,
    )
    placed_df = materialize(
        lookup_join(offsets_df, targets_df.drop("documents"), ["source"])
    )
    num_shards = max(
        config.min_shards, math.ceil((target_words or 0) / config.shard_words)
    )
    draws_df = _explode_epochs(placed_df, config).join(
        _assign_block_shards(targets_df, num_shards, config), ["source", "block"]
    )
    return MixPlan(docs, placed_df, draws_df)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, null last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.array(*(F.lit(float(value)) for value in pattern))[
        source_index % len(pattern)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def _doc_key() -> Column:
    return row_key().withField("source", F.col("source").cast("string"))


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _allocate_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` by water-filling to a common level per unit of weight.

    Sources are ordered by when they reach their caps. Each gives a candidate level, assuming that
    all preceding sources are capped and the rest share the remaining budget. No candidate exceeds
    the true level and one equals it, so the maximum is used.
    """
    source_totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights_df = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(config.max_epochs)

    cap_order_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = cap_order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = cap_order_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = config.budget * F.sum("source_size").over(full_window) - _total(
        cap, preceding_window
    )
    remaining_weight = F.sum(weight).over(full_window) - _total(
        weight, preceding_window
    )
    return (
        source_totals_df.join(source_weights_df, "source", "left")
        .withColumn(
            "level", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
        )
        .withColumn(
            "target",
            F.least(cap, weight * F.nvl(F.max("level").over(full_window), F.lit(0))),
        )
        .select("source", "source_size", "documents", "target")
    )


def _is_long_doc() -> Column:
    return F.col("size") * _LONG_DOC_DIVISOR > F.col("source_size")


def _sample_long_docs(randomized_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Sample long documents for each source's last epoch, listing their ``spot`` in ``chosen``.

    In descending size order, each is selected with probability words needed / words remaining,
    unless only one decision leaves a gap that the shorter documents can fill.
    """

    def make_state(
        remaining_words: Column, needed_words: Column, chosen: Column
    ) -> Column:
        return F.struct(
            remaining_words.alias("words"),
            needed_words.alias("wanted"),
            chosen.alias("chosen"),
        )

    def update_state(acc: Column, doc: Column) -> Column:
        needed_words = acc["wanted"]
        remaining_words = acc["words"] - doc["size"]
        overshoot, shortfall = (
            F.greatest(n, F.lit(0))
            for n in (doc["size"] - needed_words, needed_words - remaining_words)
        )
        is_sampled = (overshoot == shortfall) & (
            doc["spot"] * acc["words"] < needed_words
        )
        selected_state = make_state(
            remaining_words,
            needed_words - doc["size"],
            F.array_append(acc["chosen"], doc["spot"]),
        )
        skipped_state = make_state(remaining_words, needed_words, acc["chosen"])
        return F.when((overshoot < shortfall) | is_sampled, selected_state).otherwise(
            skipped_state
        )

    last_epoch_words = F.col("target") % F.col("source_size")
    initial_state = make_state(
        F.col("source_size"), last_epoch_words, F.array().cast("array<double>")
    )
    return (
        randomized_df.join(targets_df, "source")
        .filter(_is_long_doc())
        .groupBy("source", "source_size", "target")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "spot")), asc=False).alias(
                "docs"
            )
        )
        .withColumn("outcome", F.aggregate("docs", initial_state, update_state))
        .select("source", "source_size", "outcome.chosen")
    )


def _assign_word_offsets(
    randomized_df: DataFrame, long_doc_samples_df: DataFrame, num_docs: int
) -> DataFrame:
    """Compute each document's ``start`` offset in its source's word stream.

    Long documents are placed at either end, so the target cutoff falls among the short ones. The
    running total is computed within small ranges and then across ranges, so a large source is
    distributed over many tasks. The number of ranges does not affect the order.
    """
    num_ranges = max(_MIN_RANGES, num_docs // _DOCS_PER_RANGE)
    long_doc_range = F.when(F.array_contains("chosen", F.col("spot")), -1).otherwise(
        num_ranges
    )
    range_id = F.when(_is_long_doc(), long_doc_range).otherwise(
        F.floor(F.col("spot") * num_ranges)
    )
    doc_ranges_df = randomized_df.join(
        long_doc_samples_df, "source", "left"
    ).withColumn("stretch", range_id)
    range_window = Window.partitionBy("source").orderBy("stretch")
    doc_window = Window.partitionBy("source", "stretch").orderBy("spot", "key")

    def sum_preceding_words(window: WindowSpec) -> Column:
        return _total(F.col("size"), window.rowsBetween(Window.unboundedPreceding, -1))

    range_offsets_df = (
        doc_ranges_df.groupBy("source", "stretch")
        .agg(F.sum("size").alias("size"))
        .select("source", "stretch", sum_preceding_words(range_window).alias("origin"))
    )
    return doc_ranges_df.join(range_offsets_df, ["source", "stretch"]).select(
        "key",
        "source",
        "size",
        (F.col("origin") + sum_preceding_words(doc_window)).alias("start"),
    )


def _explode_epochs(placed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Emit a row, with its block, per ``epoch`` where a document's midpoint is below the target."""
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("target") / F.col("source_size")).cast("int")
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("start") + F.col("size") / 2
    )
    return (
        placed_df.filter("size > 0")
        .withColumn("epoch", F.explode(epochs))
        .filter(midpoint < F.col("target"))
        .withColumn("block", F.floor(midpoint / config.block_words))
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "source", "start", "epoch"))
    )


def _assign_block_shards(
    targets_df: DataFrame, num_shards: int, config: MixConfig
) -> DataFrame:
    """Assign each ``block`` of each ``source`` to a ``shard``."""
    quotas_df = targets_df.select(
        "source", F.ceil(F.col("target") / config.block_words).alias("quota")
    )
    draw_indices = F.sequence("first_draw", F.col("first_draw") + F.col("blocks") - 1)
    permuted_index = F.col("draw").cast("decimal(17,0)") * _PRIME + F.hash(
        F.lit(config.seed), "source"
    )
    return (
        lookup_join(
            allocate_blocks(quotas_df, num_shards, config.seed), quotas_df, ["source"]
        )
        .withColumn("draw", F.explode(draw_indices))
        .select(
            "source",
            F.pmod(permuted_index, F.col("quota")).cast("long").alias("block"),
            "shard",
        )
    )


def _total(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(window), F.lit(0))
