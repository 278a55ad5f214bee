"""Tables stored as plain Parquet directories, with exactly-once writes."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.sources import remote
from tallywatch.sources.files import HadoopFileSystem
from tallywatch.sources.literals import empty_df

# Completion markers added to an attempt's staging directory to record its write mode.
_APPEND = "_append"
_REPLACE = "_replace"

# Above this many new files in a directory, it is worth running a job to move them on executors.
_SMALL_FILE_COUNT = 32

Validator = Callable[[DataFrame], None]
"""Callback that checks staged rows before they become visible. Raise to abort the write."""


class IncompleteWriteError(RuntimeError):
    """A partition overwrite is in progress or was interrupted, so a read could miss rows."""


class FolderTable:
    """A directory-backed table with idempotent writes, readable by any Parquet reader.

    Each write is staged in a hidden directory, marked complete, and then moved into the table.
    Writes carry a *commit* ID: an ID that was already applied is skipped, and a write interrupted
    during the move is recovered by the next one. Nothing is deleted. Overwritten files remain
    under ``_replaced``, subject to the storage retention policy.

    Concurrent writers are not supported. Appended rows are rebalanced into well-sized files;
    disable ``resize`` if the input is already suitably partitioned.
    """

    _added_suffix = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        resize: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.files = HadoopFileSystem(spark, path)
        self.replaced_path = f"{self.path}/_replaced"
        self._resize = resize
        self._pending = f"{self.path}/_commits/pending"
        self._done = f"{self.path}/_commits/done"

    def create(self) -> None:
        """Create the table directory if it does not exist, and recover interrupted writes."""
        self.files.make_folder(self.path)
        self.finish_interrupted()

    def read(self) -> DataFrame:
        """Read all rows. If a schema is set, a table with no writes reads as empty."""
        self._check_whole()
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        if not self.files.exists(self.path):
            return empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def partitions(self) -> list[str]:
        """Return the relative partition paths, sorted by name."""
        return list(self._partitions(self.path, len(self.partition_by)))

    def read_folders(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partition directories, such as ``day=01``, without listing the others."""
        self._check_whole()
        paths = [
            path
            for name in partitions
            if self.files.exists(path := f"{self.path}/{name}")
        ]
        if not paths:
            return empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions affected by ``df``, for use in a merge.

        Partition values must be dates or numbers, which need no escaping in directory names.
        """
        self.finish_interrupted()
        path_segments = (
            F.concat_ws("=", F.lit(name), name) for name in self.partition_by
        )
        partitions = df.select(F.concat_ws("/", *path_segments)).distinct().collect()
        return self.read_folders(partition for (partition,) in partitions)

    def append(
        self, df: DataFrame, commit: str | None = None, check: Validator | None = None
    ) -> None:
        """Append ``df`` to the table."""
        self._commit(self.sized(df) if self._resize else df, commit, _APPEND, check)

    def replace_partitions(
        self,
        df: DataFrame,
        commit: str | None = None,
        check: Validator | None = None,
        also: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, writing one file per task in each.

        Partitions listed in ``also`` are overwritten even if ``df`` has no rows for them.
        """
        self._commit(df, commit, _REPLACE, check, also)

    def sized(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that each small partition is one file and large ones are split."""
        return df.hint("rebalance", *self.partition_by)

    def holds(self, commit: str) -> bool:
        """Return whether ``commit`` has been applied, after recovering interrupted writes."""
        self.finish_interrupted()
        return self.files.exists(f"{self._done}/{_commit_dir_name(commit)}")

    def finish_interrupted(self) -> None:
        """Apply every write that is fully staged but not yet fully committed."""
        for attempt in self._complete_attempts():
            self._apply(*attempt)

    def _complete_attempts(self) -> Iterator[tuple[str, str, str]]:
        for commit in self.files.entries(self._pending):
            for attempt in self.files.entries(f"{self._pending}/{commit.name}"):
                staging_dir = f"{self._pending}/{commit.name}/{attempt.name}"
                for mode in (_APPEND, _REPLACE):
                    if self.files.exists(f"{staging_dir}/{mode}"):
                        yield commit.name, staging_dir, mode

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(*self.partition_by).parquet(folder)

    def _check_whole(self) -> None:
        if any(mode == _REPLACE for *_, mode in self._complete_attempts()):
            raise IncompleteWriteError(
                f"wait for the job that rewrites {self.path}, or run it again"
            )

    def _commit(
        self,
        df: DataFrame,
        commit: str | None,
        mode: str,
        check: Validator | None,
        partitions: Iterable[str] = (),
    ) -> None:
        commit = commit or uuid.uuid4().hex
        if self.holds(commit):
            return
        staging_dir = f"{self._pending}/{_commit_dir_name(commit)}/{uuid.uuid4().hex}"
        self._write(df, staging_dir)
        if check:
            check(self.spark.read.schema(self.schema or df.schema).parquet(staging_dir))
        for partition in partitions:
            self.files.make_folder(f"{staging_dir}/{partition}")
        self.files.make_folder(f"{staging_dir}/{mode}")
        self._apply(_commit_dir_name(commit), staging_dir, mode)

    def _apply(self, commit_dir: str, staging_dir: str, mode: str) -> None:
        def merge_directory(subpath: str, depth: int) -> None:
            source = f"{staging_dir}{subpath}"
            target = f"{self.path}{subpath}"
            if not depth and mode == _REPLACE and self.files.exists(target):
                self.files.move(target, f"{self.replaced_path}/{commit_dir}{subpath}")
            if not self.files.exists(target):
                self.files.move(source, target)
            elif not depth:
                self._add_files(source, target)
            else:
                for name in self._partitions(source, 1):
                    merge_directory(f"{subpath}/{name}", depth - 1)

        merge_directory("", len(self.partition_by))
        self.files.move(f"{self._pending}/{commit_dir}", f"{self._done}/{commit_dir}")

    def _partitions(self, folder: str, depth: int) -> Iterator[str]:
        for entry in self.files.entries(folder):
            if entry.name.startswith(("_", ".")):
                continue
            if depth == 1:
                yield entry.name
            else:
                for subpath in self._partitions(f"{folder}/{entry.name}", depth - 1):
                    yield f"{entry.name}/{subpath}"

    def _add_files(self, source: str, target: str) -> None:
        if self.files.count(source) <= _SMALL_FILE_COUNT:
            for name in self._partitions(source, 1):
                self.files.move(
                    f"{source}/{name}", f"{target}/{name}{self._added_suffix}"
                )
            return
        source, target = map(self.files.executor_uri, (source, target))
        files = remote.list_files(self.spark, source).filter(
            F.col("file_path").startswith("part-")
        )
        new_path = F.concat("file_path", F.lit(self._added_suffix))
        remote.move_files(files.withColumn("new_path", new_path), source, target)


def _commit_dir_name(commit: str) -> str:
    return quote(commit, safe="")
