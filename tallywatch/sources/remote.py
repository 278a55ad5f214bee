"""Executor-side file operations using pyarrow, for cases Spark's readers do not support.

Spark reads only whole files, ignores names starting with ``_`` or ``.``, fails on colons in names,
and has no distributed file move. Pass directories as URIs from ``HadoopFileSystem.executor_uri``.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 32 << 20

_READ_AHEAD_BYTES = 64 << 10
_FILE_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("size", pa.int64()),
    ]
)
_BLOCK_SCHEMA = pa.schema(
    [*_FILE_SCHEMA, ("block", pa.int64()), ("lines", pa.list_(pa.binary()))]
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_path``, ``modified_at`` and ``size`` of each file directly in ``folder``."""

    def list_directory(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder)
        files = [info for info in fs.get_file_info(FileSelector(path)) if info.is_file]
        names = [f.base_name for f in files]
        mtimes = [f.mtime_ns // 1000 for f in files]
        yield pa.record_batch([names, mtimes, [f.size for f in files]], _FILE_SCHEMA)

    return spark.range(1, numPartitions=1).mapInArrow(
        list_directory, from_arrow_schema(_FILE_SCHEMA)
    )


def read_lines(
    files: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read each ``line`` of ``files`` from byte ``start`` up to ``size``, ignoring later bytes.

    Large files are split across tasks; each line carries its ``block`` offset and its ``position``
    in that block. An unreadable block produces a single null line.
    """
    offsets = F.sequence("start", F.col("size") - 1, F.lit(block_bytes).cast("long"))
    blocks = files.where("start < size").withColumn("block", F.explode(offsets))
    read_partition = partial(_read_blocks, folder=folder, block_bytes=block_bytes)
    return (
        _repartition_for_io(blocks, "file_path", "block")
        .mapInArrow(read_partition, from_arrow_schema(_BLOCK_SCHEMA))
        .select(
            *_BLOCK_SCHEMA.names[:-1], F.posexplode("lines").alias("position", "line")
        )
        .withColumn("line", F.col("line").cast("string"))
        .drop("size")
    )


def read_parquet_footers(files: DataFrame, folder: str) -> DataFrame:
    """Read the ``schema`` string and row count (``rows``) from each ``file_path``'s footer."""

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            footers = [
                pq.read_metadata(f"{root}/{path}", filesystem=fs) for path in paths
            ]
            schemas = [
                str(footer.schema.to_arrow_schema().remove_metadata())
                for footer in footers
            ]
            row_counts = [footer.num_rows for footer in footers]
            yield pa.record_batch(
                {"file_path": paths, "schema": schemas, "rows": row_counts}
            )

    repartitioned = _repartition_for_io(files.select("file_path"), "file_path")
    return repartitioned.mapInArrow(
        read_footers, "file_path string, schema string, rows long"
    )


def move_files(files: DataFrame, folder: str, target: str) -> None:
    """Move each ``file_path`` to its ``new_path`` in ``target`` if its ``size`` is unchanged.

    Missing files are skipped, so the operation is idempotent.
    """

    def move(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, src_dir), (_, dst_dir) = map(FileSystem.from_uri, (folder, target))
        for batch in batches:
            for file in batch.to_pylist():
                src = f"{src_dir}/{file['file_path']}"
                dst = f"{dst_dir}/{file['new_path']}"
                if fs.get_file_info(src).size == file["size"]:
                    fs.move(src, dst)
                    size_changed = fs.get_file_info(dst).size != file["size"]
                    if size_changed and not fs.get_file_info(src).is_file:
                        fs.move(dst, src)
        yield from ()

    moves = _repartition_for_io(
        files.select("file_path", "new_path", "size"), "file_path"
    )
    moves.mapInArrow(move, "unused int").write.format("noop").mode("append").save()


def _repartition_for_io(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so that AQE does not coalesce small but I/O-heavy partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _read_blocks(
    batches: Iterable[pa.RecordBatch], folder: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for block in batch.to_pylist():
            start = block["block"]
            end = min(block["block"] + block_bytes, block["size"])
            try:
                with fs.open_input_file(f"{path}/{block['file_path']}") as file:
                    lines = _read_lines_in_range(
                        file.read_at, block["start"], start, end, block["size"]
                    )
            except OSError:
                lines = [None]
            buffer.append(block | {"lines": lines})
            buffered_bytes += end - start
            if buffered_bytes >= block_bytes:
                yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)


def _read_lines_in_range(
    read_at: Callable[[int, int], bytes],
    data_start: int,
    start: int,
    end: int,
    data_end: int,
) -> list[bytes]:
    """Return the lines of byte range ``[data_start, data_end)`` that begin in ``[start, end)``."""

    def read(offset: int, end_offset: int) -> bytes:
        data = read_at(end_offset - offset, offset)
        if len(data) < end_offset - offset:
            raise OSError("the file has shrunk")
        return data

    chunks = [
        (
            read(start, end)
            if start == data_start
            else read(start - 1, end).partition(b"\n")[2]
        )
    ]
    while chunks[-1] and not chunks[-1].endswith(b"\n") and end < data_end:
        read_ahead = read(end, min(end + _READ_AHEAD_BYTES, data_end))
        chunks.append(b"".join(read_ahead.partition(b"\n")[:2]))
        end += len(read_ahead)
    *complete_lines, remainder = b"".join(chunks).replace(b"\r\n", b"\n").split(b"\n")
    return [*complete_lines, remainder] if remainder else complete_lines
