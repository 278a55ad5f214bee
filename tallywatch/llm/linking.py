"""Cluster group members using a pairwise test, without materializing the pairs.

Each group is split into blocks of bounded size. A task compares the members of a block pairwise,
skips those that are already connected, and emits at most one link per member. Blocks overlap
slightly, so a large group of similar members becomes one component at linear cost. Cross-block
comparisons run only for split groups that still have multiple components, and never between two
blocks of the largest component. No link that would join two components is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.arrays import run_start_mask
from tallywatch.operators.components import connected_components
from tallywatch.session import materialize

PairTest = Callable[[int, np.ndarray], np.ndarray]
"""Takes a row index and candidate row indices, and returns the candidates that match the row."""

CandidateFilter = Callable[[DataFrame], DataFrame]
"""Takes group members with their payloads, and drops those that provably have no link."""

# One in this many members is also assigned to a second block.
_OVERLAP = 8
# Small tiles are batched together, up to this fraction of a block's capacity.
_LOAD_AT_ONCE = 0.25
_LINKS_PER_TASK = 1_000_000


def cluster_candidates(
    memberships: DataFrame,
    payloads: DataFrame,
    make_test: Callable[[pa.Table], PairTest],
    candidate_filter: CandidateFilter = lambda members: members,
    cross_component_filter: CandidateFilter = lambda members: members,
) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by the smallest node id.

    ``memberships`` assigns a ``node`` to a ``group``; ``load`` is the fraction of a block it uses.
    ``payloads`` has one row per node, and ``make_test`` builds the test for a table of such rows.
    ``candidate_filter`` receives the members of multi-block groups, and may drop those that cannot
    have a link. ``cross_component_filter`` receives the members of groups that still have multiple
    blocks outside their largest component, with the component as ``label``, and may drop those
    with no link to another component.
    """
    memberships = memberships.withColumn("load", F.least("load", F.lit(1.0)))
    group_sizes_df = memberships.groupBy("group").agg(
        F.count("*").alias("members"), F.ceil(F.sum("load")).alias("blocks")
    )
    multi_member_groups_df = materialize(
        group_sizes_df.filter("members > 1").drop("members")
    )
    members = materialize(
        memberships.join(multi_member_groups_df, "group").join(payloads, "node")
    )

    primary_block, secondary_block = (
        _assign_block(F.col("blocks"), salt) for salt in range(2)
    )
    blocks = F.array_distinct(
        F.array(
            primary_block,
            F.when(_assign_block(_OVERLAP, 2) == 0, secondary_block).otherwise(
                primary_block
            ),
        )
    )
    within_block_df = members.withColumn("block", F.explode(blocks)).withColumn(
        "partner", F.col("block")
    )
    components_df = _find_components(
        _links(within_block_df.withColumn("label", F.col("node")), make_test)
    )

    multi_block_df = members.filter("blocks > 1").drop("blocks")
    if multi_block_df.isEmpty():
        return components_df
    labelled_df = candidate_filter(multi_block_df).join(components_df, "node", "left")
    label = F.coalesce("component", "node").alias("label")
    labelled_df = materialize(labelled_df.select("group", "node", "load", label))
    layouts_df = _plan_block_layouts(labelled_df)

    fragmented_groups_df = layouts_df.filter("outer > 1").select("group")
    if not fragmented_groups_df.isEmpty():
        candidates_df = multi_block_df.join(
            labelled_df.drop("load").join(fragmented_groups_df, "group"),
            ["group", "node"],
        )
        filtered_df = cross_component_filter(materialize(candidates_df)).select(
            *labelled_df.columns
        )
        labelled_df = materialize(
            filtered_df.union(
                labelled_df.join(fragmented_groups_df, "group", "left_anti")
            )
        )
        layouts_df = _plan_block_layouts(labelled_df)
    if layouts_df.isEmpty():
        return components_df

    unresolved_df = _assign_unresolved_blocks(labelled_df, layouts_df)
    partner = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    cross_block_df = multi_block_df.join(unresolved_df, ["group", "node"]).withColumn(
        "partner", partner
    )
    return _find_components(
        _links(cross_block_df.drop("partners"), make_test).union(components_df)
    )


def _assign_block(num_blocks: Column | int, salt: int) -> Column:
    return F.pmod(F.xxhash64("node", "group", F.lit(salt)), num_blocks)


def _plan_block_layouts(labelled_df: DataFrame) -> DataFrame:
    """Compute the block layout of each group that has multiple labels.

    ``inner`` and ``outer`` are the block counts inside and outside the ``largest`` component.
    """
    return materialize(
        labelled_df.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.count("*").alias("labels"),
            F.max_by("label", "load").alias("largest"),
            F.greatest(F.ceil(F.sum("load") - F.max("load")), F.lit(1)).alias("outer"),
            F.ceil(F.max("load")).alias("inner"),
        )
        .filter("labels > 1")
    )


def _assign_unresolved_blocks(
    labelled_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Assign a new ``block`` and a ``partners`` count to each member of a multi-label group.

    A group's first blocks hold the members outside its largest component and are compared with
    all blocks.
    """
    outer_blocks = F.col("outer")
    inner_blocks = F.col("inner")
    is_in_largest = F.col("label") == F.col("largest")
    return labelled_df.join(layouts_df, "group").select(
        "group",
        "node",
        "label",
        F.when(is_in_largest, outer_blocks + _assign_block(inner_blocks, 0))
        .otherwise(_assign_block(outer_blocks, 0))
        .alias("block"),
        F.when(is_in_largest, outer_blocks)
        .otherwise(outer_blocks + inner_blocks)
        .alias("partners"),
    )


def _links(members: DataFrame, make_test: Callable[[pa.Table], PairTest]) -> DataFrame:
    """Co-locate each block with its partner block as a tile, and link labels within each tile."""
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    tiles_df = members.withColumns(
        {
            "tile": F.xxhash64("group", *block_pair),
            "second": F.col("block") > F.col("partner"),
        }
    ).drop("group", "node", "blocks", "block", "partner")
    # Tiles are compute-heavy for their size, so Spark must not coalesce their partitions.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles_df.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "second")
        .mapInArrow(
            partial(_link_tiles, make_test=make_test), "node long, component long"
        )
    )


def _link_tiles(
    batches: Iterable[pa.RecordBatch], make_test: Callable[[pa.Table], PairTest]
) -> Iterator[pa.RecordBatch]:
    for table, offsets in _iter_complete_tiles(batches):
        pair_test = make_test(table)
        original_labels = table["label"].to_numpy()
        is_second_block = table["second"].to_numpy()
        labels = original_labels.copy()
        for start, stop in pairwise(offsets.tolist()):
            _link_tile(
                labels[start:stop],
                start,
                int(is_second_block[start:stop].argmax()),
                pair_test,
            )
        is_changed = labels != original_labels
        yield pa.record_batch(
            {"node": original_labels[is_changed], "component": labels[is_changed]}
        )


def _link_tile(
    labels: np.ndarray, row_offset: int, split_index: int, pair_test: PairTest
) -> None:
    """Merge the labels of matching rows in place.

    If a second block starts at ``split_index``, only cross-block pairs are compared.
    """
    for row in range(split_index or len(labels) - 1):
        candidate_start = max(row + 1, split_index)
        candidates = (
            np.flatnonzero(labels[candidate_start:] != labels[row]) + candidate_start
        )
        if len(candidates) and len(
            matches := pair_test(row_offset + row, row_offset + candidates)
        ):
            labels_to_merge = np.append(labels[matches - row_offset], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch tile-sorted rows into small tables of complete tiles, each with its tile offsets."""

    def get_tile_offsets(table: pa.Table) -> np.ndarray:
        return np.append(
            np.flatnonzero(run_start_mask(table["tile"].to_numpy())), len(table)
        )

    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        offsets = get_tile_offsets(table)[:-1]
        cumulative_loads = np.append(0, np.cumsum(table["load"].to_numpy()))[
            offsets[:-1]
        ]
        chunk_starts = np.flatnonzero(run_start_mask(cumulative_loads // _LOAD_AT_ONCE))
        for start, stop in pairwise([*chunk_starts, len(cumulative_loads)]):
            yield table[offsets[start] : offsets[stop]], offsets[
                start : stop + 1
            ] - offsets[start]
        pending = table[offsets[-1] :]
    if pending:
        yield pending, get_tile_offsets(pending)


def _find_components(links_df: DataFrame) -> DataFrame:
    """Compute connected components, merging bounded chunks per task before the global merge."""
    return materialize(
        connected_components(links_df.mapInArrow(_merge_links, links_df.schema))
    )


def _merge_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of links, mapping every node to its smallest connected node."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    def emit_components() -> Iterator[pa.RecordBatch]:
        if nodes := list({*parents, *parents.values()}):
            yield pa.record_batch(
                {"node": nodes, "component": [find_root(node) for node in nodes]}
            )

    for batch in batches:
        for endpoints in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(map(find_root, endpoints))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _LINKS_PER_TASK:
            yield from emit_components()
            parents.clear()
    yield from emit_components()
