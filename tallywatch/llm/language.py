"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. Every bit splits the languages into two classes, which a
binary classifier on hashed byte n-grams learns to separate using naive Bayes log-odds calibrated
by logistic regression. A text is assigned to the codeword nearest to the classifiers' margins,
which tolerates a few bit errors. The distance is the loss-weighted one of Escalera, Pujol
and Radeva, "Loss-Weighted Decoding for Error-Correcting Output Coding" (2008): for each language,
a bit is weighted by its classifier's accuracy on that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.arrays import (
    TokenizedTexts,
    to_byte_buffer,
    list_sums,
    parent_indices,
    sorted_distinct,
    split_words,
    iter_text_slices,
)
from tallywatch.llm.rows import sanitize_text, with_struct_fields
from tallywatch.llm.sampling import Sample, stratified_sample

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_NO_NGRAM_BUCKET = 1 << _BUCKET_BITS
# Shrink margins towards 0, as if every text had this many additional uninformative n-grams.
_NEUTRAL_NGRAMS = 40
_OUTPUT_FIELDS = ["lang_pred", "score", "ambiguous"]


@dataclass(frozen=True)
class LanguageModel:
    """Language codewords and per-bit classifiers. Model size is independent of corpus size."""

    languages: list[str]
    codewords: np.ndarray
    """Shape: (languages, bits)."""
    gram_weights: np.ndarray
    """Shape: (n-gram buckets, bits)."""
    bit_weights: np.ndarray
    """Shape: (languages, bits). Each row sums to 1."""

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit margins to language probabilities."""
        distances = (
            np.logaddexp(0, -margins) @ (self.bit_weights * (self.codewords > 0)).T
        )
        distances += (
            np.logaddexp(0, margins) @ (self.bit_weights * (self.codewords < 0)).T
        )
        # Codewords differ in about half their bits, so doubling a distance gap gives mean log-odds.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_prob_gap: float) -> pa.StructArray:
        """Return each text's most likely language, its probability, and an ambiguity flag."""
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_ambiguous = np.ones(len(texts), bool)
        if self.languages:
            weight_sums, ngram_counts = _sum_ngram_weights(texts, self.gram_weights)
            probs = self.decode(
                (weight_sums / (ngram_counts + _NEUTRAL_NGRAMS)[:, None])[has_letter]
            )
            sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
            predictions[has_letter] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter] = sorted_probs[:, -1]
            is_ambiguous[has_letter] = (
                sorted_probs[:, -1] - sorted_probs[:, -2] < min_prob_gap
            )
        columns = [
            pa.array(predictions, pa.string()),
            pa.array(scores),
            pa.array(is_ambiguous),
        ]
        return pa.StructArray.from_arrays(columns, _OUTPUT_FIELDS)


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 1500, sample_bytes: int = 24 << 20
) -> LanguageModel:
    """Train a model on the ``lang`` labels using a bounded sample of whole texts.

    The sample contains at most ``docs_per_language`` documents per language and ``sample_bytes``
    in total. Rows without an id or a language are ignored. A model trained on no languages labels
    every text as undetermined.
    """
    labels_df = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    return _fit(stratified_sample(docs, labels_df, docs_per_language, sample_bytes))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``ambiguous``, based only on the text.

    A text is ambiguous if its top two language probabilities differ by less than
    ``min_prob_gap``; ties go to the first language by name. A text that is null or has no letters
    is ``und`` and ambiguous, with a score of 0. Duplicate rows get the same prediction.
    """
    return with_struct_fields(
        docs, _predict_language(model, min_prob_gap), _OUTPUT_FIELDS
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.2
) -> DataFrame:
    """Return the rows whose language is neither undetermined nor ambiguous, unchanged.

    A model with no languages cannot classify anything, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER))
    return docs.filter(~_predict_language(model, min_prob_gap)["ambiguous"])


def make_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, else pick the best random balanced code."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        2 * (np.arange(num_languages) % 2) - 1,
        (math.ceil(10 * math.log2(num_languages)), 1),
    )
    candidates = (rng.permuted(balanced_splits, axis=1).T for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _predict_language(model: LanguageModel, min_prob_gap: float) -> Column:
    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield model.predict(texts, min_prob_gap)

    return predict(sanitize_text())


def _fit(sample: Sample) -> LanguageModel:
    codewords = make_codewords(len(sample.classes))
    if not codewords.size:
        return LanguageModel(
            sample.classes, codewords, np.zeros((_NO_NGRAM_BUCKET + 1, 0)), codewords
        )

    ngram_probs = _ngram_distributions(sample)
    positive, negative = codewords > 0, codewords < 0
    log_odds = np.log(ngram_probs.T @ (positive / positive.sum(0))) - np.log(
        ngram_probs.T @ (negative / negative.sum(0))
    )
    log_odds = np.pad(log_odds, ((0, 1), (0, 0))).astype(np.float32)

    slice_results = [
        _sum_ngram_weights(texts, log_odds)
        for texts in iter_text_slices([sample.texts])
    ]
    weight_sums, ngram_counts = (
        np.concatenate(arrays) for arrays in zip(*slice_results)
    )
    targets = codewords[sample.labels]
    gram_weights = np.zeros_like(log_odds)
    is_correct = np.zeros(targets.shape)
    for bit, target in enumerate(targets.T):
        features = (
            np.column_stack([weight_sums[:, bit], ngram_counts])
            / (ngram_counts + _NEUTRAL_NGRAMS)[:, None]
        )
        scale, shift = _fit_logistic_regression(features, target)
        gram_weights[:_NO_NGRAM_BUCKET, bit] = (
            scale * log_odds[:_NO_NGRAM_BUCKET, bit] + shift
        )
        is_correct[:, bit] = target * (features @ [scale, shift]) > 0

    correct_counts = 1 + np.eye(len(codewords))[sample.labels].T @ is_correct
    return LanguageModel(
        sample.classes,
        codewords,
        gram_weights,
        correct_counts / correct_counts.sum(1, keepdims=True),
    )


def _ngram_distributions(sample: Sample) -> np.ndarray:
    """Compute the smoothed n-gram distribution of each language."""
    counts = np.zeros((len(sample.classes), _NO_NGRAM_BUCKET + 1))
    text_offset = 0
    for texts in iter_text_slices([sample.texts]):
        words = _distinct_words(texts)
        languages = sample.labels[text_offset + parent_indices(words.offsets)]
        buckets, offsets = _ngram_buckets(words.vocabulary)
        word_indices = parent_indices(offsets)
        for language in sorted_distinct(languages):
            doc_freqs = np.bincount(
                words.codes[languages == language], minlength=len(words.vocabulary)
            )
            for length_buckets in buckets:
                counts[language] += np.bincount(
                    length_buckets, doc_freqs[word_indices], _NO_NGRAM_BUCKET + 1
                )
        text_offset += len(texts)
    counts = counts[:, :_NO_NGRAM_BUCKET]
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return 0.98 * probs + 0.01 * probs.mean(axis=0) + 0.01 / _NO_NGRAM_BUCKET


def _sum_ngram_weights(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sum of ``weights`` rows over its n-grams, and its n-gram count."""
    words = _distinct_words(texts)
    buckets, offsets = _ngram_buckets(words.vocabulary)

    def sum_per_text(position_values: np.ndarray) -> np.ndarray:
        word_sums = list_sums(position_values, offsets)
        return list_sums(word_sums.take(words.codes), words.offsets, np.float64)

    weight_sums = np.zeros((len(texts), weights.shape[1]))
    for bit, bucket_weights in enumerate(np.ascontiguousarray(weights.T)):
        weight_sums[:, bit] = sum_per_text(bucket_weights.take(buckets).sum(axis=0))
    return weight_sums, sum_per_text((buckets != _NO_NGRAM_BUCKET).sum(axis=0))


def _distinct_words(texts: pa.Array) -> TokenizedTexts:
    """Deduplicate each text's words so that a repeated line in another language cannot dominate."""
    words = split_words(texts)
    text_word_keys = sorted_distinct(parent_indices(words.offsets) << 32 | words.codes)
    offsets = np.searchsorted(text_word_keys, np.arange(len(texts) + 1) << 32)
    return TokenizedTexts(words.vocabulary, text_word_keys & 0xFFFFFFFF, offsets)


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and byte position, and the word offsets.

    Words are lowercased and padded with spaces; non-letter ASCII characters count as spaces. An
    n-gram must contain a letter, and may have spaces only at its ends.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    data, offsets = to_byte_buffer(padded)
    num_bytes = len(data)
    data = np.pad(data, (0, _MAX_NGRAM_LENGTH))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    data = np.where(is_letter, data, ord(" ")).astype(np.uint32)

    buckets = np.empty((_MAX_NGRAM_LENGTH, num_bytes), np.intp)
    ngram = np.zeros(num_bytes, np.uint32)
    has_letter = False
    no_inner_space = True
    for i in range(_MAX_NGRAM_LENGTH):
        ngram = ngram << 8 | data[i : i + num_bytes]
        has_letter = has_letter | is_letter[i : i + num_bytes]
        if i >= 2:
            no_inner_space = no_inner_space & is_letter[i - 1 : i - 1 + num_bytes]
        bucket = ngram * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
        buckets[i] = np.where(has_letter & no_inner_space, bucket, _NO_NGRAM_BUCKET)
    return buckets, offsets


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, with a small L2 penalty to keep weights finite on separable data."""
    ridge = 0.01 * np.eye(features.shape[1])
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        error_probs = np.exp(-np.logaddexp(0, targets * (features @ weights)))
        hessian = features.T * (error_probs * (1 - error_probs)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (targets * error_probs) - ridge @ weights
        )
    return weights
