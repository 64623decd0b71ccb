"""Stored tables: Parquet folders with an atomically switched current version.

A table lives under ``root``: each write goes to a new folder ``root/v-<stamp>``,
and only after that write has committed does a small pointer file with the next
number, ``root/_CURRENT-<number>``, appear (written under another name and renamed).
Readers follow the highest number, so they see either the old or the new version,
never a half-written one; a write that fails at any step leaves the old version
current. No pointer is ever replaced or removed, and old versions are left in place
for the operator to expire.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import fresh_work_path

POINTER = "_CURRENT-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small new text file atomically: to a temporary name, then renamed to ``path``."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath) or not fs.rename(tmp, hpath):
        raise OSError(f"{path} could not be created; another writer may have published")


def move_only_file(spark: SparkSession, folder: str, path: str) -> None:
    """Move the data file that a write left alone in the new ``folder`` to ``path``, and drop the folder."""
    fs, source = _fs(spark, folder)
    (part,) = [s.getPath() for s in fs.listStatus(source) if not s.getPath().getName().startswith(("_", "."))]
    if not fs.rename(part, _fs(spark, path)[1]):
        raise OSError(f"{path} could not be created")
    fs.delete(source, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as an intermediate table in the shared folder and read it back.

    The rows are computed once, survive lost executors, and later joins see the real
    size of the table, so Spark can broadcast a small one or split a skewed one.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "intermediate", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class _Published:
    """A folder whose newest pointer file says what is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _latest(self) -> int:
        """Number of the newest pointer; 0 if nothing was published."""
        fs, root = _fs(self.spark, self.root)
        if not fs.exists(root):
            return 0
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        return max((int(n.removeprefix(POINTER)) for n in names
                    if n.startswith(POINTER) and n.removeprefix(POINTER).isdigit()), default=0)

    def _pointer(self, number: int) -> str:
        return posixpath.join(self.root, f"{POINTER}{number:09d}")

    def exists(self) -> bool:
        return self._latest() > 0

    def current(self) -> str:
        """What the newest pointer says; empty if nothing was published."""
        latest = self._latest()
        return read_text_file(self.spark, self._pointer(latest)).strip() if latest else ""

    def _switch(self, content: str) -> None:
        write_text_file(self.spark, self._pointer(self._latest() + 1), content)


class VersionedTable(_Published):
    """A Parquet table whose current version is switched atomically after each write."""

    def current_path(self) -> str:
        return posixpath.join(self.root, self.current())

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as a new version and make it current; returns the version folder."""
        name = _version_name()
        path = posixpath.join(self.root, name)
        df.write.mode("error").parquet(path)
        self._switch(name)
        return path

    def publish_parts(self, parts: dict[str, DataFrame]) -> str:
        """Write several tables as one version (switched together by one pointer update)."""
        name = _version_name()
        for part, df in parts.items():
            df.write.mode("error").parquet(posixpath.join(self.root, name, part))
        self._switch(name)
        return posixpath.join(self.root, name)

    def read_part(self, part: str) -> DataFrame:
        return self.spark.read.parquet(posixpath.join(self.current_path(), part))


class PartitionedTable(_Published):
    """A Parquet table stored by the values of one text column, rewritten value by value.

    A write stores only the partitions it changes, under ``root/version=<stamp>``. The pointer
    lists the current folder of every partition, so one switch replaces some partitions and
    keeps the others where they are. Meant for up to some thousand values.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, schema: str):
        super().__init__(spark, root)
        self.column = column
        self.schema = schema

    def _state(self) -> dict:
        return json.loads(self.current() or '{"partitions": {}, "source": ""}')

    def partitions(self) -> dict[str, str]:
        """The version that holds each partition folder."""
        return self._state()["partitions"]

    def source(self) -> str:
        """What the last write said it was made from."""
        return self._state()["source"]

    def read(self) -> DataFrame:
        paths = [posixpath.join(self.root, f"version={version}", folder) for folder, version in self.partitions().items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(f"{self.schema}, version string").option("basePath", self.root)
                .parquet(*paths).drop("version"))

    def publish(self, df: DataFrame, values: Collection[str] | None = None, source: str = "") -> None:
        """Make ``df`` the table, or only the part of it that has ``values`` in the column.

        A value without rows in ``df`` vanishes; partitions of other values stay as they are.
        """
        name = _version_name()
        path = posixpath.join(self.root, f"version={name}")
        df.write.mode("error").partitionBy(self.column).parquet(path)
        fs, folder = _fs(self.spark, path)
        written = [s.getPath().getName() for s in fs.listStatus(folder)]
        kept = {} if values is None else {f: v for f, v in self.partitions().items() if self._value(f) not in values}
        kept |= {f: name for f in written if f.startswith(f"{self.column}=")}
        self._switch(json.dumps({"partitions": kept, "source": source}))

    def _value(self, folder: str) -> str:
        return unquote(folder.removeprefix(f"{self.column}="))


def _version_name() -> str:
    return f"v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
