"""Parquet stores the jobs write: append-only logs, versioned tables, buckets by key, partitions.

Paths are Hadoop paths under the session's working store (see ``session``).
File-system checks go through the Hadoop FileSystem of the session, so the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.getFileStatus(p).isFile())


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS") or (
        exists(spark, path) and bool(_list_names(spark, path))
    )


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when nothing was written."""
    if has_data(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class AppendLog:
    """An append-only table: a base table plus the batches appended under ``path``."""

    def __init__(self, spark: SparkSession, base: DataFrame, path: str):
        self.spark = spark
        self.base = base
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        appended = read_or_empty(self.spark, self.path, self.base.schema)
        return self.base.unionByName(appended)

    def append(self, rows: DataFrame, unless: list[str] = ()) -> None:
        """Appends ``rows``; those whose ``unless`` columns match an appended row are left out (a retry)."""
        new = rows.select(*self.base.columns)
        if unless and has_data(self.spark, self.path):
            logged = self.spark.read.schema(self.base.schema).parquet(self.path).select(*unless)
            new = new.join(logged, list(unless), "left_anti").select(*self.base.columns)
        new.write.mode("append").parquet(self.path)


class VersionedTable:
    """A table rewritten as a whole, atomically: each write is a new version folder.

    Readers take the newest committed version (folder ``v=<n>`` holding ``_SUCCESS``);
    a failed write leaves no ``_SUCCESS`` and is ignored. A single writer is assumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in _list_names(self.spark, self.path):
            if name.startswith("v=") and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_path(self) -> str | None:
        v = self.versions()
        return f"{self.path}/v={v[-1]}" if v else None

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        p = self.current_path()
        if p is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(p)

    def write(self, df: DataFrame) -> str:
        names = _list_names(self.spark, self.path)
        taken = [int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()]
        nxt = (max(taken) + 1) if taken else 1
        target = f"{self.path}/v={nxt}"
        df.write.mode("error").parquet(target)
        return target


#: For rows of many array elements. Spark unfolds a Parquet row group's arrays at once, so its groups are to hold few such rows.
WIDE_ROWS = {"parquet.block.size": str(4 << 20), "parquet.page.size.row.check.min": "4"}


class BucketedTable:
    """A table rewritten as a whole, its rows in buckets by ``keys``: joins and groups on these keys do not shuffle it.

    Every write fills a folder of its own and then commits that folder together with its number of
    buckets, so the number can change between writes. Spark knows buckets only from its catalog,
    so each folder has a table there, which other sessions add when they first read it. Dropping
    such a table leaves the files. ``options`` are those of the Parquet writer. A task sorts a whole bucket, so tables
    of large rows set ``bucket_rows``: the more rows, the more buckets, each of about that many. A single writer is assumed.
    """

    ENTRY = T.StructType([T.StructField("folder", T.StringType()), T.StructField("n_buckets", T.IntegerType())])

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], options: dict | None = None, bucket_rows: int | None = None
    ):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self.options, self.bucket_rows = options or {}, bucket_rows
        self._lists = VersionedTable(spark, f"{self.path}/lists")

    def read(self, schema: T.StructType) -> DataFrame | None:
        listed = self._lists.read(self.ENTRY)
        if listed is None:
            return None
        entry = listed.first()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        location = f"{self.path}/{entry['folder']}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {entry['folder']} ({columns}) USING parquet "
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {entry['n_buckets']} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(entry["folder"])

    def write(self, df: DataFrame) -> None:
        """Replaces the table by ``df``, with a bucket for each shuffle partition of the session or more (``bucket_rows``)."""
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if self.bucket_rows:
            buckets = max(buckets, math.ceil(df.count() / self.bucket_rows))
        folder = f"bucketed_{uuid.uuid4().hex}"
        dealt = df.repartition(buckets, *self.keys)  # one file for each bucket
        writer = dealt.write.format("parquet").options(**self.options).bucketBy(buckets, *self.keys)
        writer.option("path", f"{self.path}/{folder}").saveAsTable(folder)
        self._lists.write(self.spark.createDataFrame([(folder, buckets)], self.ENTRY).coalesce(1))


class PartitionedTable:
    """A table of named partitions whose changes are seen as a whole or not at all.

    Every write puts its files into a folder of its own, with a folder for each partition,
    and then commits a new list of the partitions that count. Readers take the newest list, so
    they never see half a write, nor a partition together with what replaced it, and files of
    other partitions stay as they are. A partition can hold the files of several writes;
    ``write_no`` tells their order. A single writer is assumed.
    """

    ENTRY = T.StructType(
        [
            T.StructField("part", T.StringType()),
            T.StructField("folder", T.StringType()),
            T.StructField("n_parts", T.IntegerType()),
            T.StructField("write_no", T.LongType()),
        ]
    )

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, column: str, part: Column):
        """``part`` gives the partition name of a row, ``column`` names it in the folders."""
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.column, self.part = column, part
        self._lists = VersionedTable(spark, f"{self.path}/lists")

    def entries(self) -> list[Row]:
        """One row for each partition of each write that counts: metadata, as many as there are folders."""
        listed = self._lists.read(self.ENTRY)
        return sorted(listed.collect()) if listed is not None else []

    def read(self, entries: Iterable[Row]) -> DataFrame:
        """The rows of these entries; a write of which all partitions are read is listed as one folder."""
        writes = defaultdict(list)
        for e in entries:
            writes[e["folder"], e["n_parts"]].append(f"{e['folder']}/{self.column}={e['part']}")
        paths = [p for (folder, n), parts in writes.items() for p in ([folder] if len(parts) == n else parts)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.parquet(*[f"{self.path}/{p}" for p in sorted(paths)])

    def write(self, rows: DataFrame, replaced: Iterable[Row] = (), part: Column | None = None) -> None:
        """Adds ``rows`` and drops the ``replaced`` entries in one step."""
        known = self.entries()
        number = max([e["write_no"] for e in known], default=0) + 1
        folder = f"data/{number}-{uuid.uuid4().hex}"
        dealt = rows.select(*self.schema.fieldNames(), (self.part if part is None else part).alias(self.column))
        dealt.hint("rebalance", self.column).write.mode("error").partitionBy(self.column).parquet(f"{self.path}/{folder}")
        parts = [n.partition("=")[2] for n in _list_names(self.spark, f"{self.path}/{folder}") if n.startswith(f"{self.column}=")]
        new = [Row(part=p, folder=folder, n_parts=len(parts), write_no=number) for p in parts]
        entries = sorted({*known} - {*replaced}) + new
        self._lists.write(self.spark.createDataFrame(entries, self.ENTRY).coalesce(1))


def materialize(spark: SparkSession, df: DataFrame, folder: str, options: dict | None = None) -> DataFrame:
    """Write ``df`` once, with these Parquet ``options``, and read it back: cuts lineage and fixes its rows."""
    target = f"{folder.rstrip('/')}/m-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).mode("error").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
