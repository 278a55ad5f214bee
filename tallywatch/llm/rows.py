"""Shared helpers for sanitizing document text, building row keys and filtering rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"\x20\x09-\x0D"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a document key that tolerates null or non-unique ids. Duplicate rows share a key."""
    # Cast to the type the key has once stored. Otherwise joins add an implicit cast, which makes
    # Spark lose track of the partitioning and shuffle the rows again.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def to_keyed_rows(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Wrap each document as a ``key`` and a ``row`` struct to avoid column name collisions."""
    return docs.select(
        (row_key() if key is None else key).alias("key"), F.struct("*").alias("row")
    )


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose ``key`` is in ``keys``, deduplicated by key."""
    matched = to_keyed_rows(docs).join(keys.select("key"), "key", "left_semi")
    return matched.dropDuplicates(["key"]).select("row.*")


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add the given struct fields to ``df`` as top-level columns."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)
