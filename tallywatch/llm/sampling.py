"""Size-limited stratified sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.rows import uniform, sanitize_text
from tallywatch.session import interim_scope, materialize

MAX_CLASSES = 1000


class Sample(NamedTuple):
    """Deterministically shuffled texts, with labels encoded as indices into ``classes``."""

    texts: pa.Array
    labels: np.ndarray
    classes: list
    class_sizes: np.ndarray
    """Number of labels per class before sampling."""


def stratified_sample(
    docs: DataFrame, labels: DataFrame, per_class: int, max_bytes: int
) -> Sample:
    """Sample up to ``per_class`` untruncated texts per class, capped at ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label`` columns; rows where either is null are ignored. Ids are
    sampled before any text is read, so the corpus is scanned once and not shuffled. The byte limit
    is computed from text lengths only, so no task ever collects the texts that exceed it.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = dict(labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"the labels name more than {MAX_CLASSES} classes")
    if not counts:
        return Sample(pa.array([], pa.string()), np.zeros(0, int), [], np.zeros(0))

    sampled_ids = _sample_ids_per_class(labels, counts, per_class)
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("place", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("bytes", F.octet_length("text"))
        .filter(F.col("bytes") <= max_bytes)
    )
    with interim_scope(docs.sparkSession):
        table = _take_round_robin(materialize(texts), max_bytes)
    classes, indices = np.unique(table["label"].to_pylist(), return_inverse=True)
    classes = classes.tolist()
    return Sample(
        table["text"].combine_chunks(),
        indices,
        classes,
        np.array([counts[c] for c in classes]),
    )


def _take_round_robin(texts: DataFrame, max_bytes: int) -> pa.Table:
    """Collect texts round-robin across classes, up to ``max_bytes`` in total."""
    sort_keys = ["place", "label"]
    running_bytes = F.sum("bytes").over(Window.orderBy(*sort_keys))
    selected = texts.select(
        *sort_keys, (running_bytes <= max_bytes).alias("fits")
    ).filter("fits")
    table = texts.join(selected, sort_keys, "left_semi").toArrow()
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _sample_ids_per_class(
    labels: DataFrame, class_counts: dict, per_class: int
) -> DataFrame:
    """Take the first ``per_class`` ids of each class in hash order, prefiltering before ranking."""
    count_map = F.create_map(
        *(F.lit(part) for entry in class_counts.items() for part in entry)
    )
    random_value = uniform(F.col("doc_id"))
    class_window = Window.partitionBy("label").orderBy(random_value, "doc_id")
    return (
        labels.filter(random_value * count_map[F.col("label")] < 2 * per_class)
        .distinct()
        .withColumn("place", F.row_number().over(class_window))
        .filter(F.col("place") <= per_class)
    )
