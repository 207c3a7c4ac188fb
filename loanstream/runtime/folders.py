"""File and folder operations on any Hadoop-compatible file system."""

import copy
import re
import uuid
from collections.abc import Collection, Iterable
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import DataStreamReader

from loanstream.runtime.local_rows import empty_table
from loanstream.runtime.settings import listing_settings, session_settings

_IGNORE_SINK_LOG = "spark.sql.streaming.fileStreamSink.ignoreMetadata"
_HIDDEN = re.compile("(^|/)[_.]")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{},]")


class FileSignature(NamedTuple):
    """Size and modification time, used to detect that the file at a path has changed."""

    size: int
    modified_ms: int


class Folder:
    """A file system path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._location.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._location = self._location.suffix(f"/{name}")
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def is_same(self, other: "Folder") -> bool:
        """Return whether both folders have the same fully qualified path."""
        qualified_path = self._file_system.makeQualified(self._location)
        return qualified_path.equals(other._file_system.makeQualified(other._location))

    def relative(self, uris: Iterable[str]) -> list[str]:
        """Convert file URIs reported by Spark to paths relative to this folder."""
        base = self._file_system.makeQualified(self._location).toUri().getPath()
        return [
            unquote(urlsplit(uri).path).removeprefix(f"{base.rstrip('/')}/")
            for uri in uris
        ]

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def required(self) -> "Folder":
        """Return this folder, or raise `FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def has(self, pattern: str) -> bool:
        """Return whether any entry in the folder matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def has_data(self) -> bool:
        """Return whether the folder contains anything besides hidden files and markers."""
        return self.has("[!_.]*")

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.has("_SUCCESS")

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the entries that match a glob pattern."""
        if not len(statuses := self._matches(pattern)):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return [path.rpartition("/")[2] for path in self._fetched(paths)]

    def files(self, entries: Collection[str]) -> list[str]:
        """Recursively list the non-hidden files in ``entries``, relative to this folder.

        Spark parallelises large listings and skips files that are still being copied.
        """
        if not entries:
            return []
        reader = self.spark.read.schema("unread string").option(
            "recursiveFileLookup", True
        )
        uris = self._fetched(self.load_entries(entries, reader)._jdf.inputFiles())
        return [path for path in self.relative(uris) if not _HIDDEN.search(path)]

    def stamps(self, entries: Collection[str]) -> dict[str, FileSignature]:
        """Return the `FileSignature` of each non-empty file in `files`, without opening it."""
        if not entries:
            return {}
        reader = self.spark.read.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        files_df = self.load_entries(entries, reader, "binaryFile")
        df = files_df.select(
            "_metadata.file_path", "length", unix_millis("modificationTime")
        )
        uris, *stats = df.toArrow().to_pydict().values()
        signatures = zip(self.relative(uris), map(FileSignature, *stats), strict=True)
        return {
            path: sig
            for path, sig in signatures
            if sig.size and not _HIDDEN.search(path)
        }

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><n>``, in ascending order."""
        suffixes = (name.removeprefix(prefix) for name in self.names(f"{prefix}[0-9]*"))
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._file_system.createNewFile((self / name)._location)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path."""
        with closing(self._file_system.create(self._location, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Use only for small files."""
        with closing(self._file_system.open(self._location)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. Use only on the calling job's own output."""
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self} to {target}")

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def discard(self) -> None:
        """Delete the folder recursively. Use only on folders the caller wrote in this run."""
        self._file_system.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Delete the folder when the application exits. The `discard` restriction applies."""
        self._file_system.deleteOnExit(self._location)

    def append(self, df: DataFrame, max_rows_per_file: int = 0) -> None:
        """Append rows as Parquet in a new subfolder, isolated from failed jobs' partial output."""
        writer = df.write.option("maxRecordsPerFile", max_rows_per_file)
        writer.parquet(f"{self.path}/added-{uuid.uuid4().hex}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the folder with ``df`` as Parquet and write a ``_SUCCESS`` marker."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self.path)

    def read(self, schema: str, partitioned: bool = False) -> DataFrame:
        """Read the folder as Parquet, or return an empty DataFrame if it does not exist.

        Partition discovery is enabled only when ``partitioned`` is true.
        """
        if not self.exists():
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", not partitioned
        )
        return self.load(reader)

    def load(self, reader: DataFrameReader, file_format: str = "parquet") -> DataFrame:
        """Load the path with a preconfigured reader."""
        with session_settings(self.spark, listing_settings(self.spark)):
            return reader.load(self.path, file_format)

    def load_matching(self, pattern: str, reader: DataFrameReader) -> DataFrame:
        """Load the Parquet folders that match a glob pattern into one DataFrame."""
        # Otherwise Spark treats the glob as a folder, checks it for streaming sink metadata and
        # logs a failure.
        with session_settings(self.spark, {_IGNORE_SINK_LOG: "true"}):
            return (self / pattern).load(reader)

    def load_entries(
        self,
        entries: Iterable[str],
        reader: DataFrameReader,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Load paths relative to this folder into one DataFrame, without glob expansion."""
        paths = [f"{self.path}/{_escape_glob(entry)}" for entry in sorted(entries)]
        with session_settings(self.spark, listing_settings(self.spark)):
            return reader.load(paths, file_format)

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._location) or []

    def _fetched(self, jarray) -> list[str]:
        """Convert a Java array to strings using one JVM transfer instead of one per element."""
        joined = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(jarray)
            .mkString("\0")
        )
        return joined.split("\0") if joined else []


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file under a folder, regardless of age.

    By default Spark skips files more than a week older than the latest one it has seen, and a
    file moved into the folder keeps its original modification time.
    """
    return spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )


def _escape_glob(name: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", name)
