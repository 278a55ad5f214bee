"""Spark session configuration and shared temporary storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources.files import HadoopFileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_REQUIRED_SETTINGS = {
    # Use UTC for all timestamps and dates.
    "spark.sql.session.timeZone": "UTC",
    # Fail on overflow instead of producing a null that would drop the row.
    "spark.sql.ansi.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge sessions locally before a high-volume account's records are shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Keep Arrow batches small: sending one to Python holds several off-heap copies of it.
_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Streaming state on a cluster outgrows the heap, so store it on disk and checkpoint only changes.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_scoped_temp_paths: ContextVar[list[str] | None] = ContextVar(
    "scoped_interims", default=None
)


def build_session(name: str = "tallywatch") -> SparkSession:
    """Get or create a configured session. Set its resources with ``spark-submit`` options."""
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    return configure_session(SparkSession.getActiveSession() or builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings, and its defaults for any unset keys."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    defaults = _DEFAULTS | (_LOCAL_DEFAULTS if _is_local(spark) else _CLUSTER_DEFAULTS)
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a folder until it exits. A cluster must name one.
    """
    path = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="tallywatch-")
        HadoopFileSystem(spark, path).delete_on_exit(path)
        spark.conf.set(SHARED_DIR_CONFIG_KEY, path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory, deleted when Spark exits.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it gives the
    optimizer accurate size statistics, which keeps estimates realistic in iterative jobs.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "interim")
    rows.write.parquet(path)
    if (temp_paths := _scoped_temp_paths.get()) is None:
        HadoopFileSystem(spark, path).delete_on_exit(path)
    else:
        temp_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_sorted(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort and materialize ``rows`` so that filters on the first sort column can skip files."""
    # Parquet keeps no statistics for timestamps in Spark's default encoding.
    with setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        return materialize(rows.orderBy(*sort_cols))


@contextmanager
def interim_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context when it ends, rather than when Spark exits."""
    temp_paths: list[str] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in temp_paths:
            HadoopFileSystem(spark, path).delete(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
