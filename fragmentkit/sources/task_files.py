"""Stream files from within a task, for formats that Spark's readers would have to load fully into memory."""

import io
from typing import BinaryIO

from pyarrow import fs

# Spark's URI schemes for the file systems that PyArrow supports.
STREAMABLE_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")
BUFFER_BYTES = 1 << 20


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified URI to a PyArrow file system and the path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    authority, _, path = rest.removeprefix("//").partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return file_system, f"{root}/{path}"


def open_for_reading(uri: str) -> BinaryIO:
    file_system, path = resolve_file_system(uri)
    return io.BufferedReader(file_system.open_input_file(path), BUFFER_BYTES)
