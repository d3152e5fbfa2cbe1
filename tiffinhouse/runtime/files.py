"""Small-file I/O on the session's Hadoop file system (HDFS, an object store or local disk)."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Directory:
    """A handle to a directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._own_names: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self.has(""):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(""))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name. Only names generated here can be passed to `discard`."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry whose name this instance generated with `new_name`."""
        if name not in self._own_names:
            raise ValueError(f"{self.path_of(name)} was not made by this run")
        self._files.delete(self._entry(name), True)

    @contextmanager
    def discarding_on_error(self, name: str) -> Iterator[None]:
        """Delete the entry with `discard` if the block raises."""
        try:
            yield
        except Exception:
            self.discard(name)
            raise

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def move(self, name: str, target: str) -> None:
        """Rename an entry. Fails if `target` already exists."""
        if self.has(target):
            raise FileExistsError(self.path_of(target))
        if not self._files.rename(self._entry(name), self._entry(target)):
            raise OSError(
                f"could not move {self.path_of(name)} to {self.path_of(target)}"
            )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if it already exists."""
        temp_name = self.new_name("_draft")
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))


class Journal:
    """An append-only log stored as a directory of single-line JSON records, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Directory(spark, path)

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the journal is empty.

        Uses binary search, because years of loads make the directory too large to list every time.
        """
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, number: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._name(number)))

    def write(self, number: int, record: dict[str, Any]) -> None:
        """Append a record. Fails if another writer has already used the number."""
        self._folder.create_text(self._name(number), json.dumps(record) + "\n")

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
