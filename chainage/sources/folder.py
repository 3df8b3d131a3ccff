"""Directory listing and small JSON metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

# Spark leaves this directory behind when a write is interrupted.
_SPARK_TEMP_DIR = "_temporary"
_DRAFT_PREFIX = "_draft-"


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._child("")).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called ``name``."""
        return self._files.exists(self._child(name))

    def has_folder(self, name: str) -> bool:
        """Return whether the directory contains a subdirectory called ``name``."""
        return self._files.isDirectory(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the entries matching the glob ``pattern``, in sorted order."""
        if not self.has(""):
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._child(""), glob_filter)
        )

    def partitions(self, columns: Sequence[str]) -> list[str]:
        """List the relative paths of the Hive-style partition directories for ``columns``."""
        paths = [""]
        for column in columns:
            subfolders = (
                (path, Folder(self.spark, f"{self.path}/{path}")) for path in paths
            )
            paths = [
                f"{path}{name}/"
                for path, folder in subfolders
                for name in folder.names(f"{column}=*")
            ]
        return [path.rstrip("/") for path in paths]

    def require_unused_or_marked(self, marker_file: str) -> None:
        """Raise if the directory is not empty, unless ``marker_file`` identifies it as earlier output."""
        names = [
            name
            for name in self.names()
            if name != _SPARK_TEMP_DIR and not name.startswith(_DRAFT_PREFIX)
        ]
        if names and marker_file not in names:
            raise FileExistsError(
                f"{self.path} is in use for something else: it holds {names[0]}"
            )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._child(""))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Raise if ``new_name`` already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def read_note(self, name: str) -> Any:
        """Parse a JSON file. Return ``None`` if it is missing or empty."""
        if not self.has(name):
            return None
        stream = self._plain_files.open(self._child(name))
        try:
            content = bytes(stream.readAllBytes())
        finally:
            stream.close()
        return json.loads(content) if content else None

    def write_note(self, name: str, value: Any) -> None:
        """Write a small value to a JSON file."""
        self.write_file(name, f"{json.dumps(value, indent=2)}\n".encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file via a temporary file and rename, so a crash leaves either the old or the new content."""
        temp_path = self._child(f"{_DRAFT_PREFIX}{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._plain_files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._plain_files.rename(temp_path, target_path):
            self._rename_over(temp_path, target_path)

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and register it for deletion on application exit."""
        if self.has(""):
            raise FileExistsError(f"{self.path} is already in use")
        self.create()
        self._files.deleteOnExit(self._child(""))

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Yield a unique subdirectory path under ``parent``, and delete it only if the ``with`` block succeeds."""
        name = f"{parent}/{uuid.uuid4().hex}"
        yield name
        self._files.delete(self._child(name), True)

    def _rename_over(self, source, target) -> None:
        """Rename with the ``OVERWRITE`` option, which HDFS requires to replace an existing file."""
        jvm = self.spark._jvm
        rename_enum = getattr(self.spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(source, target, options)

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._child("").getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _plain_files(self):
        """The raw file system for local paths, since checksum sidecars cannot be renamed atomically with their files."""
        return (
            self._files.getRawFileSystem()
            if self._files.getUri().getScheme() == "file"
            else self._files
        )
