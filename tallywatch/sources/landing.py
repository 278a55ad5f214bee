"""The landing directory: JSON Lines files from the detector, awaiting ingestion into the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions import wire
from tallywatch.operators.landing import SUFFIX, is_landing_file
from tallywatch.sources import remote
from tallywatch.sources.tables import FolderTable


class _JsonLinesTable(FolderTable):
    _added_suffix = SUFFIX

    def _write(self, df: DataFrame, folder: str) -> None:
        df.select(wire.to_message()).write.text(folder)


class LandingFolder:
    """A directory of ``*.jsonl`` files, written by the detector or appended to by other writers.

    Subdirectories are neither read nor listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive: str | None = None,
        block_bytes: int = remote.BLOCK_BYTES,
    ) -> None:
        self._table = _JsonLinesTable(spark, path, resize=False)
        self._files = self._table.files
        self._block_bytes = block_bytes
        self.spark = spark
        self.path = self._table.path
        self.archive_path = archive or f"{self.path}/archived"

    @property
    def location(self) -> str:
        """The fully qualified path of the directory."""
        return self._files.qualified(self.path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.make_folder(self.path)

    def land(self, transactions: DataFrame, commit: str | None = None) -> None:
        """Write decoded transactions as new immutable files, each visible only once complete."""
        self._table.append(transactions, commit)

    def listing(self) -> DataFrame:
        """Return the ``file_path``, ``modified_at`` and ``size`` of each landing file."""
        return remote.list_files(self.spark, self._uri(self.path)).filter(
            is_landing_file()
        )

    def lines(self, byte_ranges: DataFrame | None = None) -> DataFrame:
        """Read lines from all files, or from the ``start`` offset of those in ``byte_ranges``."""
        if byte_ranges is None:
            byte_ranges = self.listing().withColumn("start", F.lit(0).cast("long"))
        return remote.read_lines(byte_ranges, self._uri(self.path), self._block_bytes)

    def archive(self, files: DataFrame, label: str) -> None:
        """Move ``files`` to archive subdirectory ``label``, skipping any whose size has changed."""
        moves = files.withColumn("new_path", F.col("file_path"))
        remote.move_files(
            moves, self._uri(self.path), self._uri(f"{self.archive_path}/{label}")
        )

    def without_archived(self, files: DataFrame, label: str) -> DataFrame:
        """Filter out files whose names are already archived under ``label``."""
        archive_dir = f"{self.archive_path}/{label}"
        if not self._files.exists(archive_dir):
            return files
        archived = remote.list_files(self.spark, self._uri(archive_dir))
        return files.join(archived, "file_path", "left_anti")

    def _uri(self, folder: str) -> str:
        self._files.make_folder(folder)
        return self._files.executor_uri(folder)
