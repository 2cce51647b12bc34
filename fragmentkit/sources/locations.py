"""Basic file operations on any file system accessible to Spark."""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems where rename is atomic and fails if the target exists.
SAFE_RENAME_SCHEMES = ("hdfs", "webhdfs", "viewfs", "abfs", "abfss")
# Replaced directories are backed up under this name, which Spark's readers ignore.
SUPERSEDED = "_superseded"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A path resolved with the Spark session's file system configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop_path = self._path_class(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for files."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def scheme(self) -> str:
        return self.qualified().partition(":")[0]

    def mounted_path(self) -> Path | None:
        """Return the local path, or None if the file system is only accessible through Spark's connectors."""
        uri = self.file_system.makeQualified(self.hadoop_path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        return [status.getPath().getName() for status in self._matches(pattern)]

    def has(self, name: str) -> bool:
        return self.file_system.exists(self.hadoop_path.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self.hadoop_path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a file in this directory, or return False if it already exists.

        The commit is a single exclusive operation: a hard link on a mounted file system, a rename where renames never
        overwrite, or otherwise a direct create, since object stores only expose an object once it is complete.
        """
        local_dir = self.mounted_path()
        temp_name = f".draft-{uuid.uuid4().hex}"
        try:
            if local_dir:
                local_dir.mkdir(parents=True, exist_ok=True)
                (local_dir / temp_name).write_bytes(text.encode())
                try:
                    os.link(local_dir / temp_name, local_dir / name)
                finally:
                    (local_dir / temp_name).unlink()
            elif self.scheme() in SAFE_RENAME_SCHEMES:
                self._create(temp_name, text)
                source, target = (
                    self.hadoop_path.suffix(f"/{file_name}")
                    for file_name in (temp_name, name)
                )
                return not self.has(name) and self.file_system.rename(source, target)
            else:
                self._create(name, text)
        except (FileExistsError, Py4JJavaError):
            if not self.has(name):
                raise
            return False
        return True

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield an unused output path whose contents end up at this location when the block succeeds.

        An existing directory stays in place until then, and is backed up under a sibling `SUPERSEDED` directory.
        """
        destination = self.file_system.makeQualified(self.hadoop_path)
        if not self.file_system.exists(destination):
            yield destination.toString()
            return
        backup = self._path_class(
            destination.getParent(),
            f"{SUPERSEDED}/{destination.getName()}-{uuid.uuid4().hex}",
        )
        staging = backup.suffix(".draft")
        yield staging.toString()
        for source, target in ((destination, backup), (staging, destination)):
            if not self.file_system.rename(source, target):
                raise OSError(
                    f"could not move {source.toString()} to {target.toString()}"
                )

    def _matches(self, pattern: str) -> Sequence:
        escaped_dir = escape_glob(self.hadoop_path.toString())
        return (
            self.file_system.globStatus(self._path_class(f"{escaped_dir}/{pattern}"))
            or ()
        )

    def _create(self, name: str, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path.suffix(f"/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
