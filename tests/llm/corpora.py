"""Synthetic documents, plus edge-case rows and columns that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tallywatch import schemas
from tests.support import make_df

DOCUMENT_SCHEMA = schemas.table(
    doc_id=LongType(), text=StringType(), lang=StringType(), source=StringType()
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row size start score shard epoch content count place word term terms label node group "
    "cuts outcome part message host blocks fingerprint token_ids kept removed_chars"
).split() + ["odd.name"]


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(10**6)}" for _ in range(num_words)]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


LONG_TEXT = ". ".join(generate_text(("long", index), 10) for index in range(70_000))


def documents(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples; trailing fields are optional."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        (dict(zip(DOCUMENT_SCHEMA.names, row)) for row in values),
    )


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
