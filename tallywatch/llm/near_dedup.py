"""Near-duplicate detection with MinHash LSH, odd sketches and exact verification.

1. Sketch every document once, and collapse documents with identical shingle sets into one node.
2. Treat nodes that share an LSH band as candidates. Use their odd sketches, 64 bytes each, to prune
   pairs that are too different to be near-duplicates, and group the rest into candidate clusters.
3. Fetch only the texts in candidate clusters, and verify matches on their full shingle sets.

Both clustering passes use ``linking``, so neither enumerates all pairs in a group or sends a whole
group to a single task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from tallywatch.llm.linking import PairTest, cluster_candidates
from tallywatch.llm.odd_sketch import (
    SKETCH_TYPE,
    SimilarityRule,
    estimate_similarity,
    exact_shingle_sets,
    hashed_shingle_sets,
    read_bitmaps,
    sketch,
)
from tallywatch.llm.rows import select_rows_by_key, row_key, sanitize_text
from tallywatch.operators.joins import lookup_join
from tallywatch.session import materialize

BLOCK_DOCS = 1024

_BYTES_PER_DOC = 4096


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Texts are split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard
    similarity of their shingle sets meets the rule's threshold. Each connected component of matches
    is identified by its smallest ``doc_id``, which is the document kept.

    A text shorter than a shingle counts as one shingle. A null text or one without words has no
    shingles and never matches. ``component_id`` is null only if the component has no non-null id,
    and duplicate rows get the same result. ``block_docs`` limits how many documents a task compares
    and does not affect the result.
    """
    return _resolve_duplicates(docs, rule, block_docs).drop("key")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return one unchanged copy of each row that ``find_near_duplicates`` marks as kept."""
    return select_rows_by_key(
        docs, _resolve_duplicates(docs, rule, BLOCK_DOCS).filter("kept")
    )


def _resolve_duplicates(
    docs: DataFrame, rule: SimilarityRule, block_docs: int
) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, rule))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(
            F.min(F.struct("key", "bytes", "n_shingles", "bands", "bitmap")).alias(
                "one"
            ),
            F.min("key.doc_id").alias("doc_id"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "set_digest",
            "doc_id",
            "one.*",
        )
    )

    def with_texts(selected_nodes: DataFrame) -> DataFrame:
        texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
        joined = texts.join(nodes.join(selected_nodes, "node"), "key").dropDuplicates(
            ["key"]
        )
        return joined.select(*selected_nodes.columns, "bitmap", "text")

    def prefilter(members: DataFrame, by_label: bool) -> DataFrame:
        key_cols = ["node", "label"] if by_label else ["node"]
        texts = (
            members
            if "text" in members.columns
            else with_texts(members[key_cols].distinct())
        )
        occurrences = texts.select(
            *key_cols, F.explode(_shingles(rule)).alias("shingle")
        )
        unique = (
            _shingles_unique_to_component(occurrences)
            if by_label
            else _shingles_unique_to_node(occurrences)
        )
        return _filter_by_overlap_bound(
            members, unique, nodes.select("node", "n_shingles"), rule
        )

    prefilters = partial(prefilter, by_label=False), partial(prefilter, by_label=True)
    buckets = nodes.select(
        F.explode("bands").alias("group"), "node", F.lit(1 / block_docs).alias("load")
    )
    bitmaps = nodes.select("node", "bitmap")
    candidates = cluster_candidates(
        buckets, bitmaps, partial(_make_sketch_test, rule=rule), *prefilters
    )

    load = F.greatest(F.col("bytes") / _BYTES_PER_DOC, F.lit(1.0)) / block_docs
    candidate_groups = nodes.join(candidates, "node").select(
        F.col("component").alias("group"), "node", load.alias("load")
    )
    texts = with_texts(candidates.select("node"))
    components = cluster_candidates(
        candidate_groups, texts, partial(_make_exact_test, rule=rule), *prefilters
    )

    assignments = nodes.join(components, "node", "left").select(
        "set_digest", "doc_id", F.coalesce("component", "node").alias("component")
    )
    min_doc_ids = assignments.groupBy("component").agg(
        F.min("doc_id").alias("least_id")
    )
    canonical_ids = lookup_join(assignments, min_doc_ids, ["component"]).select(
        "set_digest", "least_id"
    )
    component_id = F.coalesce("least_id", "key.doc_id")
    return sketches.join(canonical_ids, "set_digest", "left").select(
        "key",
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    @F.arrow_udf(SKETCH_TYPE)
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield sketch(texts, rule)

    return docs.select(
        row_key().alias("key"),
        F.octet_length("text").alias("bytes"),
        sketch_texts(sanitize_text()).alias("sketch"),
    ).select("key", "bytes", "sketch.*")


def _shingles(rule: SimilarityRule) -> Column:
    @F.arrow_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingle_sets = [
                hashes.view(np.int64)
                for hashes in hashed_shingle_sets(texts, rule.shingle_words)
            ]
            yield pa.array(shingle_sets, pa.list_(pa.int64()))

    return hash_shingles("text")


def _shingles_unique_to_node(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of shingles that appear in only one node."""
    shingle_counts = occurrences.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("count")
    )
    return shingle_counts.filter("count = 1")


def _shingles_unique_to_component(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of shingles that appear in only one component."""
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_common")
    )
    return lookup_join(
        occurrences, shingle_flags.filter("is_common"), ["shingle"], "left_anti"
    )


def _filter_by_overlap_bound(
    members: DataFrame,
    unique_shingles: DataFrame,
    set_sizes: DataFrame,
    rule: SimilarityRule,
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that a single other document contains all of a member's shared shingles.
    Documents that land in a hot bucket because of a common passage have too many unique shingles
    to pass, as do near-duplicate clusters that are slightly too different to merge. Counting those
    shingles takes linear time and avoids pairwise comparisons within the bucket or across clusters.
    """
    unique_counts = unique_shingles.groupBy("node").agg(F.count("*").alias("private"))
    members_with_sizes = members.join(set_sizes, "node")
    min_sizes = members_with_sizes.groupBy("group").agg(
        F.min("n_shingles").alias("smallest")
    )
    max_intersection = F.col("n_shingles") - F.col("private")
    min_union = F.col("private") + F.greatest("smallest", max_intersection)
    return (
        lookup_join(members_with_sizes, min_sizes, ["group"])
        .join(unique_counts, "node", "left")
        .fillna({"private": 0})
        .filter(100 * max_intersection >= rule.min_percent * min_union)
    )


def _make_sketch_test(rows: pa.Table, rule: SimilarityRule) -> PairTest:
    bitmaps = read_bitmaps(rows["bitmap"].combine_chunks())

    def filter_by_sketch(row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            estimate_similarity(bitmaps[row], bitmaps[candidates], rule)
            >= rule.min_estimate
        ]

    return filter_by_sketch


def _make_exact_test(rows: pa.Table, rule: SimilarityRule) -> PairTest:
    filter_by_sketch = _make_sketch_test(rows, rule)
    shingles, offsets = exact_shingle_sets(
        rows["text"].combine_chunks(), rule.shingle_words
    )
    sizes = np.diff(offsets)
    last_seen_row = np.full(shingles.max() + 1, -1, np.int32)

    def filter_by_jaccard(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_sketch(row, candidates)
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        overlap = list_sums(is_shared, lengths_to_offsets(sizes[candidates]), np.int64)
        return candidates[
            100 * overlap
            >= rule.min_percent * (sizes[row] + sizes[candidates] - overlap)
        ]

    return filter_by_jaccard
