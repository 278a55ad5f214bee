"""Document quality scoring with attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. The model encodes each passage,
weights it with gated attention, and scores the weighted mean of the encodings. A single bad passage
can therefore determine the score of a long document. See Ilse, Tomczak and Welling,
"Attention-based Deep Multiple Instance Learning" (2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.arrays import (
    to_list_array,
    list_sums,
    parent_indices,
    iter_text_slices,
)
from tallywatch.llm.passages import NUM_FEATURES, PassageBags, extract_passage_features
from tallywatch.llm.rows import sanitize_text, with_struct_fields
from tallywatch.llm.sampling import Sample, stratified_sample

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BATCH_SIZE = 128
_TRAINING_STEPS = 800
_LEARNING_RATE = 0.02
_WEIGHT_PENALTY = 3e-4


class _ForwardPass(NamedTuple):
    """Intermediate activations and output scores of a forward pass."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A passage encoder, gated attention and an output layer, with a few thousand parameters."""

    weights: dict[str, np.ndarray]
    passage_words: int

    @classmethod
    def untrained(cls, passage_words: int) -> "QualityModel":
        """Create a deterministically initialized model that scores every text 0.5."""
        rng = np.random.default_rng(0)
        init_stddev = _ENCODING_SIZE**-0.5
        weights = {
            "encoder": rng.normal(0, 0.3, (NUM_FEATURES, _ENCODING_SIZE)),
            "encoder_bias": np.zeros(_ENCODING_SIZE),
            "content": rng.normal(0, init_stddev, (_ENCODING_SIZE, _ATTENTION_SIZE)),
            "gate": rng.normal(0, init_stddev, (_ENCODING_SIZE, _ATTENTION_SIZE)),
            "attention": rng.normal(0, init_stddev, _ATTENTION_SIZE),
            "score": np.zeros(_ENCODING_SIZE),
            "score_bias": np.zeros(1),
        }
        return cls(weights, passage_words)

    def forward(self, bags: PassageBags) -> _ForwardPass:
        """Run a forward pass to score the bags."""
        w = self.weights
        bag_idx = parent_indices(bags.offsets)
        encodings = np.tanh(bags.features @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encodings @ w["content"])
        gate = _sigmoid(encodings @ w["gate"])
        attn_logits = (content * gate) @ w["attention"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bags.offsets[:-1])[bag_idx]
        )
        attention = exp_logits / list_sums(exp_logits, bags.offsets)[bag_idx]
        pooled = list_sums(attention[:, None] * encodings, bags.offsets)
        scores = _sigmoid(pooled @ w["score"] + w["score_bias"])
        return _ForwardPass(encodings, content, gate, attention, pooled, scores)

    def gradients(
        self, bags: PassageBags, labels: np.ndarray, sample_weights: np.ndarray
    ) -> dict:
        """Compute the gradients of the cross-entropy loss, with one sample weight per bag."""
        w = self.weights
        bag_idx = parent_indices(bags.offsets)
        fwd = self.forward(bags)
        d_logit = sample_weights * (fwd.scores - labels)
        d_pooled = np.outer(d_logit, w["score"])[bag_idx]
        d_attn_logits = fwd.attention * (
            d_pooled * (fwd.encodings - fwd.pooled[bag_idx])
        ).sum(axis=1)
        d_gated = np.outer(d_attn_logits, w["attention"])
        d_content = d_gated * fwd.gate * (1 - fwd.content**2)
        d_gate = d_gated * fwd.content * fwd.gate * (1 - fwd.gate)
        d_encodings = (1 - fwd.encodings**2) * (
            fwd.attention[:, None] * d_pooled
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        return {
            "encoder": bags.features.T @ d_encodings,
            "encoder_bias": d_encodings.sum(axis=0),
            "content": fwd.encodings.T @ d_content,
            "gate": fwd.encodings.T @ d_gate,
            "attention": (fwd.content * fwd.gate).T @ d_attn_logits,
            "score": fwd.pooled.T @ d_logit,
            "score_bias": d_logit.sum(keepdims=True),
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 3000,
    sample_bytes: int = 32 << 20,
    passage_words: int = 64,
) -> QualityModel:
    """Train on a bounded sample of full texts, using ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The sample is limited to ``docs_per_class`` documents per label and ``sample_bytes`` in total,
    and is reweighted to the true class proportions. Invalid or null labels and unknown ids are
    ignored, duplicate labels count once, and a document with both labels is an example of both
    classes. Without any labels, the model scores every text 0.5.
    """
    label = F.col("quality").cast("int").alias("label")
    valid_labels = labels.select("doc_id", label).filter(F.col("label").isin(0, 1))
    return _fit(
        stratified_sample(docs, valid_labels, docs_per_class, sample_bytes),
        passage_words,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and per-passage ``attention`` weights to ``docs``.

    The score depends only on the text, so duplicate rows get the same score. A null or empty text
    is scored as one empty passage, and long texts are not truncated.
    """

    @F.arrow_udf("score double, attention array<double>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            bags = extract_passage_features(texts, model.passage_words)
            result = model.forward(bags)
            columns = [
                pa.array(result.scores),
                to_list_array(result.attention, bags.offsets),
            ]
            yield pa.StructArray.from_arrays(columns, ["score", "attention"])

    return with_struct_fields(
        docs, score_texts(sanitize_text()), ["score", "attention"]
    )


def _fit(sample: Sample, passage_words: int) -> QualityModel:
    """Train with mini-batch Adam, decaying the learning rate linearly to zero."""
    model = QualityModel.untrained(passage_words)
    first_moments = {
        name: np.zeros_like(value) for name, value in model.weights.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in model.weights.items()
    }
    for step, batch in zip(
        range(1, _TRAINING_STEPS + 1),
        cycle(_iter_training_batches(sample, passage_words)),
    ):
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(*batch).items():
            gradient += _WEIGHT_PENALTY * model.weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            model.weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return model


def _iter_training_batches(
    sample: Sample, passage_words: int
) -> Iterator[tuple[PassageBags, np.ndarray, np.ndarray]]:
    """Yield the bags, labels and sample weights of each mini-batch."""
    if not sample.classes:
        return
    class_weights = (
        sample.class_sizes / sample.class_sizes.sum() / np.bincount(sample.labels)
    )
    num_batches = -(-len(sample.labels) // _BATCH_SIZE)
    for doc_idx in np.array_split(
        np.random.default_rng(0).permutation(len(sample.labels)), num_batches
    ):
        class_idx = sample.labels[doc_idx]
        bags = extract_passage_features(sample.texts.take(doc_idx), passage_words)
        yield bags, np.array(sample.classes)[class_idx], num_batches * class_weights[
            class_idx
        ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
