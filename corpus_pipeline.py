"""Corpus pipeline from raw documents to token ids: language filter, dedup, source mix and encoding.

Each stage consumes the full output of the previous one. Results are materialized to shared storage,
so losing an executor never recomputes an earlier stage. Every stage except the last preserves its
input columns, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.llm.exact_dedup import drop_exact_duplicates
from tallywatch.llm.language import fit_language_model, filter_identified
from tallywatch.llm.near_dedup import drop_near_duplicates
from tallywatch.llm.pieces import encode_texts
from tallywatch.llm.queries import read_corpus, load_default_codec, build_default_mix
from tallywatch.session import materialize, configure_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents it cannot identify.

    This drops ambiguous texts and texts with no letters, including null and empty ones. If no row
    has a language label, only texts with no letters are dropped.
    """
    configure_session(spark)
    return filter_identified(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id."""
    configure_session(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default source mix into shuffled shards. Each document appears 0 to 3 times."""
    configure_session(spark)
    return build_default_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with SentencePiece token ids and their validation columns."""
    configure_session(spark)
    return encode_texts(docs, load_default_codec()).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
