"""Exact deduplication using Grace hashing.

Records are partitioned by content hash, and each bucket is loaded into an open-addressing hash
table that compares full contents, so a hash collision never merges two different texts. Records
that do not fit in a bucket's table are spilled to the shared directory and repartitioned with a
new seed until every bucket fits.

The same hash table is first used for a map-side combine, which limits skew: even a text that makes
up a third of the corpus reaches its bucket as one record per input task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.llm.arrays import SLICE_BYTES, byte_lengths, slice_bounds
from tallywatch.llm.rows import WHITESPACE, select_rows_by_key, row_key
from tallywatch.operators.joins import lookup_join
from tallywatch.session import materialize

MAX_TABLE_BYTES = 64 << 20

# Python memory overhead per record, excluding its content.
_RECORD_OVERHEAD_BYTES = 700

# A record represents ``copies`` rows with the same content; ``key`` identifies the first. It is
# either unresolved (``content`` is set), resolved (``group_size`` is set), or a duplicate that the
# map-side combine merged into the unresolved record whose key is ``merged_into``.
_KEY_TYPE = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])
_RECORD_SCHEMA = pa.schema(
    [
        ("key", _KEY_TYPE),
        ("text_sha256", pa.string()),
        ("content", pa.binary()),
        ("content_hash", pa.int64()),
        ("copies", pa.int64()),
        ("merged_into", _KEY_TYPE),
        ("keep_id", pa.int64()),
        ("group_size", pa.int64()),
        ("kept", pa.bool_()),
    ]
)


def find_exact_duplicates(
    docs: DataFrame, table_bytes: int = MAX_TABLE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared and hashed after collapsing each run of ASCII whitespace to a single space.
    Null and empty texts are equal. Exactly one row per group is kept, even if rows are identical:
    the one with the smallest id (nulls last).
    ``table_bytes`` bounds task memory and does not affect the result; a text larger than the limit
    gets its own hash table.
    """
    return _resolve_duplicates(docs, table_bytes).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, table_bytes: int = MAX_TABLE_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return select_rows_by_key(
        docs, _resolve_duplicates(docs, table_bytes).where("kept")
    )


@dataclass(slots=True)
class _DuplicateGroup:
    """Records with identical content."""

    content_hash: int
    content: bytes
    records: list[dict]

    def first(self) -> dict:
        return min(self.records, key=_record_sort_key)

    def size(self) -> int:
        return sum(record["copies"] for record in self.records)


class ContentHashTable:
    """Linear-probing hash table that groups records by content, with a load factor of at most 0.5."""

    def __init__(self, max_bytes: int) -> None:
        self._slots: list[_DuplicateGroup | None] = [None] * (
            2 * (max_bytes // _RECORD_OVERHEAD_BYTES) + 3
        )
        self.room = max_bytes
        self.groups: list[_DuplicateGroup] = []

    def add(self, record: dict) -> bool:
        """Insert a record, or return False if its content is new and the table is full.

        Content that is rejected once is always rejected, so a group is never split.
        """
        content_hash = record["content_hash"]
        content = record["content"]
        slot = content_hash % len(self._slots)
        while (group := self._slots[slot]) is not None:
            if group.content_hash == content_hash and group.content == content:
                break
            slot = (slot + 1) % len(self._slots)
        if group is None:
            if self.room <= 0 and self.groups:
                return False
            group = self._slots[slot] = _DuplicateGroup(content_hash, content, [])
            self.groups.append(group)
            self.room -= len(content)
        group.records.append(record | {"content": None})
        self.room -= _RECORD_OVERHEAD_BYTES
        return True


def _resolve_duplicates(docs: DataFrame, table_bytes: int) -> DataFrame:
    schema = from_arrow_schema(_RECORD_SCHEMA)
    records = _build_unresolved_records(docs).mapInArrow(
        partial(_combine_partition, table_bytes=table_bytes), schema
    )
    num_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pass_results = []
    while num_buckets:
        partition_key = F.coalesce("content_hash", F.xxhash64("key"))
        pass_df = materialize(
            records.repartition(
                num_buckets, F.xxhash64(partition_key, F.lit(len(pass_results)))
            ).mapInArrow(partial(_resolve_bucket, table_bytes=table_bytes), schema)
        )
        pass_results.append(pass_df.drop("content"))
        records = pass_df.where(F.col("content").isNotNull())
        spilled_bytes = records.agg(
            F.sum(F.length("content") + _RECORD_OVERHEAD_BYTES)
        ).first()[0]
        num_buckets = math.ceil(2 * (spilled_bytes or 0) / table_bytes)

    records = reduce(DataFrame.union, pass_results)
    resolved_df = records.where(F.col("group_size").isNotNull())
    group_cols = ["keep_id", "group_size", "text_sha256"]
    merged_df = lookup_join(
        records.where(F.col("merged_into").isNotNull()).select("key", "merged_into"),
        resolved_df.where("copies > 1")
        .select(F.col("key").alias("merged_into"), *group_cols)
        .distinct(),
        ["merged_into"],
    )
    return resolved_df.select("key", *group_cols, "kept").union(
        merged_df.select("key", *group_cols, F.lit(False))
    )


def _build_unresolved_records(docs: DataFrame) -> DataFrame:
    # Skip single spaces: they need no replacement and account for nearly all whitespace.
    whitespace_pattern = rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]"
    text = F.regexp_replace(
        F.coalesce(F.col("text").cast("string"), F.lit("")), whitespace_pattern, " "
    )
    return docs.select(
        row_key().alias("key"), text.cast("binary").alias("content")
    ).select(
        "key",
        "content",
        F.xxhash64("content").alias("content_hash"),
        F.sha2("content", 256).alias("text_sha256"),
        F.lit(1).alias("copies"),
    )


def _combine_partition(
    batches: Iterable[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates within one partition, flushing the hash table whenever it fills up."""

    def flush(table: ContentHashTable) -> Iterator[dict]:
        for group in table.groups:
            canonical = group.first()
            yield canonical | {"content": group.content, "copies": group.size()}
            for record in group.records:
                if record is not canonical:
                    yield {"key": record["key"], "merged_into": canonical["key"]}

    table = ContentHashTable(table_bytes)
    for record in _batches_to_records(batches):
        table.add(record)
        if table.room <= 0:
            yield from _records_to_batches(flush(table))
            table = ContentHashTable(table_bytes)
    yield from _records_to_batches(flush(table))


def _resolve_bucket(
    batches: Iterable[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resolve the groups that fit in this bucket's hash table and pass other records through."""

    def resolve_records() -> Iterator[dict]:
        table = ContentHashTable(table_bytes)
        for record in _batches_to_records(batches):
            if record["content"] is None or not table.add(record):
                yield record
        for group in table.groups:
            canonical = group.first()
            group_fields = {
                "keep_id": canonical["key"]["doc_id"],
                "group_size": group.size(),
            }
            for record in group.records:
                yield record | group_fields | {"kept": record is canonical}

    return _records_to_batches(resolve_records())


def _record_sort_key(record: dict) -> tuple[float, int]:
    doc_id = record["key"]["doc_id"]
    return math.inf if doc_id is None else doc_id, record["key"]["text_hash"]


def _batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start, stop in slice_bounds(
            byte_lengths(batch["content"].fill_null(b"")), SLICE_BYTES
        ):
            yield from batch[start:stop].to_pylist()


def _records_to_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record.get("content") or b"") + _RECORD_OVERHEAD_BYTES
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
