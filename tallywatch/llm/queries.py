"""Queries that run each operator with production settings on a directory of corpus tables.

The directory contains one ``NAME.parquet`` per table: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.chat import render_perspectives
from tallywatch.llm.exact_dedup import find_exact_duplicates
from tallywatch.llm.fingerprints import fingerprint, fit_lexicon
from tallywatch.llm.html_extraction import extract_main_text
from tallywatch.llm.language import fit_language_model, identify_languages
from tallywatch.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from tallywatch.llm.near_dedup import find_near_duplicates
from tallywatch.llm.odd_sketch import SimilarityRule
from tallywatch.llm.pieces import PieceCodec, encode_texts, load_codec
from tallywatch.llm.quality import fit_quality_model, score_quality
from tallywatch.llm.sentence_dedup import remove_repeated_spans
from tallywatch.session import configure_session

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.7
PIECE_MODEL = "piece_bpe_32k.model"

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY content)
"""


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Build a corpus-sized mix, cycling the weights 5, 2, 1 over the sources in name order."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def load_default_codec(tokenizer_dir: str | None = None) -> PieceCodec:
    """Load the 32,000-piece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_codec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with its length and the counts of removed blocks."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "repeated_blocks", "furniture_blocks"
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint, using a lexicon fitted on the whole corpus."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return fingerprint(docs, fit_lexicon(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document, with SentencePiece parity and round-trip checks."""
    encoded = encode_texts(read_corpus(spark, data_dir), load_default_codec())
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document and report how much was removed."""
    cleaned = remove_repeated_spans(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "removed_sentences", "removed_chars")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, once with each participant as the assistant."""
    return render_perspectives(read_corpus(spark, data_dir, "conversations"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a third of the documents for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80 percent Jaccard similarity on four-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityRule(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document the default mix uses, and in which shards."""
    return build_default_mix(read_corpus(spark, data_dir)).usage()


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``.

    The result is false for a null id.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
