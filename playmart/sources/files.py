"""Path utilities and atomic directory commits for Hadoop-compatible file systems."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# On object stores, a directory rename copies each file and is not atomic.
_OBJECT_STORE_SCHEMES = {
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cos",
    "cosn",
    "obs",
    "swift",
}


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Location:
        return Location(self.spark, self._fs.makeQualified(self._handle).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def matches_any(self) -> bool:
        """Return whether this path has any matches when treated as a glob pattern."""
        return bool(self._fs.globStatus(self._handle))

    def folder_names(self) -> list[str]:
        """Return sorted names of immediate subdirectories, or ``[]`` if the path is missing."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._handle)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the size of each file directly in this directory, except those Spark ignores."""
        entries = self._fs.listStatus(self._handle) if self.exists() else []
        sizes = {entry.getPath().getName(): entry.getLen() for entry in entries}
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def total_size(self) -> int:
        return self._fs.getContentSummary(self._handle).getLength()

    def age_seconds(self) -> float:
        """Return the seconds since this directory, or any file under it, was last modified."""
        latest_mtime_ms = self._fs.getFileStatus(self._handle).getModificationTime()
        files = self._fs.listFiles(self._handle, True)
        while files.hasNext():
            latest_mtime_ms = max(latest_mtime_ms, files.next().getModificationTime())
        return time.time() - latest_mtime_ms / 1000

    def renames_folders_atomically(self) -> bool:
        scheme = self._handle.toUri().getScheme() or self._fs.getUri().getScheme()
        return scheme.lower() not in _OBJECT_STORE_SCHEMES

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``. The target must not exist, but its parent directory must."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._handle, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a file atomically using a single-file rename, which all stores support."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        temp_file.move_to(self)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Location]:
        """Yield a unique subdirectory path that is deleted on exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            temp_dir._fs.delete(temp_dir._handle, True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[Location]:
        """Yield a hidden staging path that is renamed to ``self / name`` on success.

        A single rename commits the output. Spark readers ignore the staging path, so a crash
        inside the block exposes no partial output.
        """
        with self.temporary("_draft") as staging_dir:
            yield staging_dir / name
            (staging_dir / name).move_to(self / name)


# Called with a dataset's name and staged output. Raise an exception to abort publishing.
AuditHook = Callable[[str, Location], None]


def sidecar_location(data_dir: Location, name: str) -> Location:
    """Return the path for sidecar data, such as rejects, that reads of ``data_dir`` ignore."""
    return data_dir / "_attached" / name


def write_with_rejects(df: DataFrame, staging_dir: Location, file_format: str) -> bool:
    """Stage ``df`` in one pass, routing rows flagged ``rejected`` to the ``rejects`` sidecar.

    Returns whether any row was rejected.
    """
    partitioned_dir = Location(staging_dir.spark, f"{staging_dir}-unsorted")
    df.write.partitionBy("rejected").format(file_format).save(partitioned_dir.path)
    accepted_dir = partitioned_dir / "rejected=false"
    rejected_dir = partitioned_dir / "rejected=true"
    accepted_dir.make_folder()
    accepted_dir.move_to(staging_dir)
    if not rejected_dir.exists():
        return False
    if log.isEnabledFor(logging.INFO):
        rejected_count = (
            staging_dir.spark.read.format(file_format).load(rejected_dir.path).count()
        )
        log.info("%d bad lines or files are set aside", rejected_count)
    sidecar_location(staging_dir, "").make_folder()
    rejected_dir.move_to(sidecar_location(staging_dir, "rejects"))
    return True
