"""File utilities for any file system that Spark is configured to use."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Hadoop URI schemes that have a different name in PyArrow.
_ARROW_SCHEMES = {"s3a": "s3"}

# File systems on which only the Hadoop client can overwrite a file atomically.
_HDFS_SCHEMES = ("hdfs:", "viewfs:")

# Buffer size used by tasks when copying a file.
COPY_BYTES = 1 << 20


class Folder:
    """Driver-side access to a folder through Hadoop. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(os.fspath(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def locate(self, name: str) -> str:
        """Return the fully qualified path of an entry, including its scheme."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._entry(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        statuses = self._fs.globStatus(self._entry(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the paths as one string to make a single JVM call instead of several per file.
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:])

    def files(self, name: str) -> set[str]:
        """Recursively list a folder's non-hidden files, as paths relative to that folder."""
        file_system, root = resolve_file_system(self.locate(name))
        file_infos = file_system.get_file_info(
            arrow_fs.FileSelector(root, recursive=True)
        )
        visible_files = (
            entry
            for entry in file_infos
            if entry.is_file and not entry.base_name.startswith(".")
        )
        return {entry.path.removeprefix(f"{root}/") for entry in visible_files}

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, never overwriting an existing one."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def create_folder(self, name: str) -> None:
        """Create a folder and any missing parents."""
        if self.path.startswith("file:"):
            file_system, path = resolve_file_system(self.locate(name))
            file_system.create_dir(path)
        else:
            self._fs.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"another writer has created {self.locate(new_name)}")

    def replace(self, name: str, new_name: str) -> None:
        """Atomically rename a file, overwriting the destination if it exists."""
        self.create_folder(new_name.rpartition("/")[0])
        if self.path.startswith(_HDFS_SCHEMES):
            self._replace_through_hadoop(name, new_name)
        else:
            file_system, root = resolve_file_system(self.path)
            file_system.move(f"{root}/{name}", f"{root}/{new_name}")

    def _replace_through_hadoop(self, name: str, new_name: str) -> None:
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(self._fs.getUri(), self._fs.getConf())
        context.rename(self._entry(name), self._entry(new_name), options)

    def _entry(self, name: str):
        return self._path_class(self.locate(name))


def resolve_file_system(address: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use inside a Python task."""
    scheme, _, rest = (
        "file:" + address if address.startswith("/") else address
    ).partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    return arrow_fs.FileSystem.from_uri(uri)


def read_chunks(address: str) -> Iterator[bytes]:
    """Yield a file's bytes in chunks, for use inside a task."""
    file_system, path = resolve_file_system(address)
    with file_system.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(COPY_BYTES):
            yield chunk


@contextmanager
def whole_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, moving it into place only once it is complete.

    Each attempt writes its own hidden temp file, so retried and speculative tasks cannot conflict.
    """
    file_system, path = resolve_file_system(address)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
