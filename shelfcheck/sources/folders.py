"""Directory listing, marker files and staging on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        root = self._hadoop.Path(self.path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(root)
        self._root = self._files.makeQualified(root)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._below(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, relative to this directory."""
        prefix = f"{self._root.toString()}/"
        return [
            match.getPath().toString().removeprefix(prefix)
            for match in self._matches(pattern)
        ]

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def last_match(self, pattern: str) -> str | None:
        """Return the file name of the last match in sort order, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def touch(self, name: str) -> None:
        """Create an empty file, overwriting any existing one."""
        self._files.create(self._below(name), True).close()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._below(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        staged_name = f"_staging-{uuid.uuid4().hex}"
        with closing(self._files.create(self._below(staged_name), False)) as stream:
            stream.write(text.encode())
        self.publish(staged_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._below(name), self._below(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subdirectory, which is deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._below(name), True)

    def publish(self, staged_name: str, name: str) -> None:
        """Rename a staged file to `name`, overwriting any existing file."""
        target = self._below(name)
        self._files.mkdirs(target.getParent())
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._root.toUri(), self._files.getConf()
        )
        context.rename(self._below(staged_name), target, options)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._below(pattern)) or []

    def _below(self, name: str):
        return self._hadoop.Path(self._root, name)
