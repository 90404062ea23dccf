"""Result tables that streaming jobs keep up to date part by part.

A table lies in parts (say, the messages of one range of offsets), each in a
folder of its own.  A commit writes the parts that change to new folders and then
one small file that names the folders of all parts of all tables.  Readers see
everything before the commit or everything after it, and a job stopped halfway
leaves the tables as they were.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"


class Store:
    """The tables under one folder, on any file system that Spark reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._mine: set[str] = set()  # what this object wrote, and may remove once replaced
        self.version, self.tables = 0, {}
        versions = [name for name in self._names("versions") if name.isdigit()]
        if versions:
            self.version = max(map(int, versions))
            text = spark.read.text(self._in("versions", str(self.version)), wholetext=True).first()[0]
            self.tables = json.loads(text)

    def _in(self, *names: str) -> str:
        return os.path.join(self.folder, *names)

    def _names(self, *folder: str) -> list[str]:
        path = self._path(self._in(*folder))
        return [f.getPath().getName() for f in self._files.listStatus(path)] if self._files.exists(path) else []

    def parts(self, table: str) -> set[str]:
        return set(self.tables.get(table, {}))

    def read(self, table: str, schema: str | StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table, or of those ``parts`` of it that exist."""
        folders = self.tables.get(table, {})
        wanted = [self._in(folders[p]) for p in sorted(folders if parts is None else folders.keys() & set(parts))]
        return self.spark.read.schema(schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], schema)

    def commit(self, gone: dict[str, Iterable[str]] | None = None, as_dealt: Iterable[str] = (),
               **tables: DataFrame) -> None:
        """Replace parts: each table's rows name theirs in the column ``part``.

        ``gone`` names parts of a table that end unless ``tables`` has rows for them.
        Rows are gathered by part, large parts in several files, but for the tables
        ``as_dealt``, which are written from where their rows are.
        """
        changed, replaced = {name: dict(parts) for name, parts in self.tables.items()}, []
        for name, parts in (gone or {}).items():
            replaced += [changed[name].pop(part) for part in parts if part in changed.get(name, {})]
        for name, rows in tables.items():
            folder = f"{name}-{uuid.uuid4().hex}"
            rows = rows if name in as_dealt else rows.hint("rebalance", PART)
            rows.write.partitionBy(PART).parquet(self._in(folder))
            parts = changed.setdefault(name, {})
            for found in self._names(folder):
                if found.startswith(f"{PART}="):
                    part, path = found[len(PART) + 1:], f"{folder}/{found}"
                    replaced.append(parts.get(part))
                    parts[part] = path
                    self._mine.add(path)
        number = self.version + 1
        draft, final = self._in(f"draft-{uuid.uuid4().hex}"), self._in("versions", str(number))
        out = self._files.create(self._path(draft))
        out.write(bytearray(json.dumps(changed).encode()))
        out.close()
        self._files.mkdirs(self._path(self._in("versions")))
        if not self._files.rename(self._path(draft), self._path(final)):
            raise RuntimeError(f"another job has written version {number} of {self.folder}")
        self._mine.add(f"versions/{number}")
        for old in {*replaced, f"versions/{self.version}"} & self._mine:
            self._files.delete(self._path(self._in(old)), True)
            self._mine.remove(old)
        self.version, self.tables = number, changed


def part_of(*numbers: str | Column):
    """A part's name made of whole numbers."""
    return F.concat_ws("_", *[(F.col(n) if isinstance(n, str) else n).cast("string") for n in numbers]).alias(PART)


def names_of(rows: DataFrame) -> list[str]:
    """The different parts that ``rows`` belong to."""
    return [r[0] for r in rows.select(PART).distinct().collect()]
