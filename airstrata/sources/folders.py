"""Folder operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

WRITER_MARKER_PATTERN = r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc"


class Folder:
    """File system metadata operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._path.depth()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def hidden_entries(self) -> Iterator[str]:
        """Recursively yield relative paths that Spark ignores due to a leading ``_`` or ``.``.

        Folder paths end with a slash. Writer markers such as ``_SUCCESS`` are excluded.
        """
        glob_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        while self._files.globStatus(self._new_path(f"{glob_prefix}/*")):
            for entry in self._files.globStatus(self._new_path(f"{glob_prefix}/[_.]*")):
                if not re.fullmatch(WRITER_MARKER_PATTERN, entry.getPath().getName()):
                    relative_path = (
                        entry.getPath().toString().removeprefix(f"{self.uri}/")
                    )
                    yield relative_path + "/" * entry.isDirectory()
            glob_prefix += "/*"

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    def new_child(self, label: str) -> OwnedFolder:
        """Return a new, uniquely named path inside this folder."""
        return OwnedFolder(self, label)


class OwnedFolder(Folder):
    """A folder with a unique random name. Only these can be removed, which protects other data."""

    def __init__(self, parent: Folder, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


class Journal(Folder):
    """An append-only log of JSON records, numbered from 1 and each written atomically."""

    def length(self) -> int:
        """Count the records by binary search, since streaming jobs write too many to list."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(
                self._new_path(self._path, _record_file_name(number))
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def latest(self) -> dict[str, Any] | None:
        return self.record(length) if (length := self.length()) else None

    def record(self, number: int) -> dict[str, Any]:
        stream = self._files.open(self._new_path(self._path, _record_file_name(number)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, number: int, record: dict[str, Any]) -> None:
        """Write record ``number``, or raise ``FileExistsError`` if it already exists."""
        temp_file = self.new_child("pending")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self / _record_file_name(number))


def _record_file_name(number: int) -> str:
    return f"{number:010d}.json"
