"""Paths on the cluster's file systems, resolved with the session's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from copy import copy
from typing import NamedTuple

from pyspark.sql import SparkSession

# Parquet codec for tables where storage size matters more than the speed of Spark's default codec.
COMPACT_CODEC = "zstd"


class DataFile(NamedTuple):
    """File metadata captured at listing time."""

    path: str
    size: int
    modified: int


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on the local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = spark.sparkContext._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(str(path)).getFileSystem(self._configuration)
        self._path = self._system.makeQualified(self._path_class(str(path)))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self.at(f"{self}/{name}")

    def at(self, uri: str) -> Location:
        """Return the path for a fully qualified URI on the same file system."""
        new_path = copy(self)
        new_path._path = self._path_class(uri)
        return new_path

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file or directory tree, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def data_files(self) -> list[DataFile]:
        """List this file or the files in this directory, skipping hidden ones like `_SUCCESS`."""
        files = (
            DataFile(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._system.listStatus(self._path)
            if status.isFile()
        )
        return sorted(
            file for file in files if not re.search(r"/[_.][^/]*$", file.path)
        )

    def read_text(self, max_bytes: int = 2**31 - 1) -> str:
        """Read up to `max_bytes` of a UTF-8 file (all by default), decompressing it if needed."""
        codec_factory = getattr(
            self._java, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._configuration).getCodec(self._path)
        with closing(self._system.open(self._path)) as raw_stream:
            stream = codec.createInputStream(raw_stream) if codec else raw_stream
            return bytes(stream.readNBytes(max_bytes)).decode(errors="replace")

    def create(self, content: str) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        temp_file = self.at(f"{self}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(content.encode())
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")


class TemporaryFolder(Location):
    """A new, randomly named directory that is deleted on request or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        super().__init__(spark, f"{parent_dir}/{prefix}-{uuid.uuid4().hex}")
        self._own_path = self._path
        self._system.mkdirs(self._own_path)
        self._system.deleteOnExit(self._own_path)

    def keep(self) -> None:
        """Prevent the directory from being deleted on application exit."""
        self._system.cancelDeleteOnExit(self._own_path)

    def remove(self) -> None:
        self._system.delete(self._own_path, True)
        self._system.cancelDeleteOnExit(self._own_path)
