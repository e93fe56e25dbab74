"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

import os
import uuid
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# HDFS rejects renames onto an existing file. On other file systems, this lock prevents races
# between threads of the same application.
_rename_lock = Lock()

PUT_IF_ABSENT = "fs.option.create.conditional.overwrite"


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class StoragePath:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def hadoop(self):
        """Return the Hadoop FileSystem and Path objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> str:
        """Return the fully qualified URI, so that readers cannot resolve it against another base."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """List directory entries in sorted order, excluding those that Spark treats as hidden."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise FileExistsError if it already exists.

        If several applications race, exactly one succeeds. This requires a conditional put on S3
        and a hard link on a local disk, because both allow a rename to overwrite its target.
        """
        fs, path = self.hadoop()
        scheme = fs.getUri().getScheme()
        if scheme == "s3a":
            try:
                _write_and_close(
                    fs.createFile(path).must(PUT_IF_ABSENT, True).build(), text
                )
            except Py4JJavaError as exc:
                if self.exists():
                    raise FileExistsError(self.path) from exc
                raise
            return

        parent_dir, _, _ = self.path.rpartition("/")
        temp_file = StoragePath(self.spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        _, temp_path = temp_file.hadoop()
        try:
            _write_and_close(fs.create(temp_path, False), text)
            if scheme == "file":
                os.link(
                    *(fs.makeQualified(p).toUri().getPath() for p in (temp_path, path))
                )
            else:
                temp_file.move_to(self)
        finally:
            fs.delete(temp_path, False)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path without overwriting an existing target."""
        fs, path = self.hadoop()
        _, destination = target.hadoop()
        fs.mkdirs(destination.getParent())
        with _rename_lock:
            if not fs.exists(destination) and fs.rename(path, destination):
                return
        if fs.exists(destination):
            raise FileExistsError(target.path)
        raise OSError(f"could not move {self.path} to {target.path}")
