"""File and directory utilities for any Hadoop-compatible file system."""

import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Keep row groups small: Spark reads up to one at a time, and documents are large and compress 10x.
DOCUMENT_ROW_GROUP_BYTES = 16 * 1024 * 1024
_SUCCESS_FILE_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_publish_lock = threading.Lock()


def has_document_columns(df: DataFrame) -> bool:
    return bool({"content", "content_b64"} & set(df.columns))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    # Every table version is retained, so compression ratio matters more than write speed.
    writer = df.write.format("parquet").option("compression", "zstd")
    if has_document_columns(df):
        writer = writer.option("parquet.block.size", DOCUMENT_ROW_GROUP_BYTES)
    return writer


def write_parquet(df: DataFrame, folder: str) -> None:
    """Write Parquet to a new directory, skipping the _SUCCESS marker since nothing polls for it."""
    parquet_writer(df).option(_SUCCESS_FILE_OPTION, False).save(folder)


class Location:
    """A file or directory accessed through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def modified_at(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def n_files(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def stamp(self) -> str:
        """Return a fingerprint that changes when files are added, removed or replaced."""
        summary = self._system.getContentSummary(self._path)
        return f"{summary.getFileCount()}-{summary.getLength()}-{self.modified_at()}"

    def children(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def entries(self) -> Iterator[tuple[str, bool]]:
        """Lazily yield ``(path, is_directory)`` for each entry. Safe for large directories."""
        statuses = self._system.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString(), status.isDirectory()

    def make_folder(self) -> bool:
        """Create the directory, or return False if the path already exists."""
        return not self.exists() and self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file, failing if it already exists."""
        self._create(self._path, content)

    def publish_text(self, text: str) -> bool:
        """Create the file atomically, or return False if another writer created it first."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._create(temp_path, text.encode())
        # HDFS rejects a rename onto an existing file; other file systems need the check and lock.
        with _publish_lock:
            return not self.exists() and self._system.rename(temp_path, self._path)

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def _create(self, path, content: bytes) -> None:
        stream = self._system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
