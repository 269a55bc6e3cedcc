"""File-system steps Spark's writers do not offer: existence, listing, rename.

They go through the Hadoop ``FileSystem`` of the session, so they work the same
on a local disk, HDFS or an object store.  Replacements are done by writing
the new content beside the target and renaming it into place; the previous
content is renamed aside first and removed only after the new one is in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop file system of a path, reached through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = self._jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path)) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path)) if s.isFile()]

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def read_text(self, path: str) -> str:
        """The whole of a small UTF-8 file."""
        stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file; its folder is made when missing."""
        stream = self._fs.create(self._Path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def remove_own(self, path: str) -> None:
        """Remove a folder this process created (a staging copy or a set-aside)."""
        self._fs.delete(self._Path(path), True)


def swap_in(spark: SparkSession, staged: str, target: str) -> None:
    """Put the folder ``staged`` in place of ``target`` by renames.

    The old target is renamed to a set-aside name, the staged folder is renamed
    to the target, then the set-aside is removed.  A stop between the renames
    leaves the old content under ``<target>.replaced-*``; ``recover`` puts it
    back before the next replacement starts.
    """
    fs = FileSystem(spark, target)
    aside = None
    if fs.exists(target):
        aside = f"{target}.replaced-{uuid.uuid4().hex[:12]}"
        fs.rename(target, aside)
    parent = target.rsplit("/", 1)[0]
    if parent and not fs.exists(parent):
        fs.mkdirs(parent)
    fs.rename(staged, target)
    if aside is not None:
        fs.remove_own(aside)


def recover(spark: SparkSession, target: str) -> None:
    """Undo an interrupted ``swap_in``: restore a set-aside when the target is gone."""
    fs = FileSystem(spark, target)
    if fs.exists(target):
        return
    parent, name = target.rsplit("/", 1)
    asides = sorted(d for d in fs.list_dirs(parent) if d.startswith(f"{name}.replaced-"))
    if asides:
        fs.rename(f"{parent}/{asides[-1]}", target)
