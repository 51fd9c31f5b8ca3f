"""The model store: Parquet tables under one root folder.

The stored table is touched only once the new rows exist in full, so a build
that fails leaves it as it was, and a model may be rebuilt from the very table it
replaces.  Partitioned tables, the large ones, are written once: dynamic
partition overwrite swaps the partitions that receive rows at job commit.  A table
without partitions is replaced from a staging copy, which stays behind if the
run is interrupted; the next run that asks for the table finishes the replacement.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmart.session import use_utc


class DuplicateKeyError(ValueError):
    """The rows to merge hold a key more than once."""


class TableStore:
    """Named Parquet tables under ``root``; partitioned tables use ``date_id`` folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        use_utc(spark)

    # -- file system -------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def remove_own(self, path: str) -> None:
        """Remove a staging folder this store created in the current run."""
        fs, p = self._fs(path)
        fs.delete(p, True)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _next(self, name: str) -> str:
        """Where the rows that replace an unpartitioned table are staged."""
        return f"{self.root}/_staging/next-{name}"

    def exists(self, name: str) -> bool:
        """Whether the table is stored in full, after finishing a replacement that was interrupted."""
        if self._exists(f"{self.path(name)}/_SUCCESS"):
            return True
        if not self._exists(f"{self._next(name)}/_SUCCESS"):
            return False
        self.spark.read.parquet(self._next(name)).write.mode("overwrite").parquet(self.path(name))
        return True

    # -- reads -------------------------------------------------------------------
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table; with ``schema``, exactly those columns (missing ones as NULL).

        Giving the schema skips inference from file footers and reads a table
        that has no rows yet.
        """
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def stored_columns(self, name: str) -> StructType:
        return self.spark.read.option("mergeSchema", "true").parquet(self.path(name)).schema

    # -- writes ------------------------------------------------------------------
    def _stage(self, df: DataFrame, name: str) -> tuple[str, DataFrame]:
        staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("error").parquet(staging)
        return staging, self.spark.read.parquet(staging).select(*df.columns)

    def by_partition(self, df: DataFrame, partition_by: str) -> DataFrame:
        """Rows of one partition value together, a large one split over several tasks."""
        return df.hint("rebalance", partition_by)

    def staged(self, df: DataFrame, name: str) -> tuple[str, DataFrame]:
        """Write ``df`` to a new staging folder; returns the folder (for ``remove_own``) and the rows read from it."""
        return self._stage(df, name)

    def _files(self, name: str, partition_by: str) -> dict[str, str]:
        """The table's files with the partition value of each."""
        found = {}
        for file in self.spark.read.schema("_none int").parquet(self.path(name)).inputFiles():
            folder = re.search(f"/{partition_by}=([^/]*)/[^/]*$", file)
            if folder is None:
                raise ValueError(f"{name} is not partitioned by {partition_by}")
            found[file] = folder[1]
        return found

    def _swap(self, df: DataFrame, name: str, partition_by: str, replaced: Callable[[str], bool]) -> None:
        """Put ``df`` in the place of the partitions it has rows for; leave others without rows if ``replaced`` says so."""
        old = self._files(name, partition_by)
        (self.by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(self.path(name)))
        rest = StructType([f for f in df.schema.fields if f.name != partition_by])
        kept = {value for file, value in self._files(name, partition_by).items() if file in old}
        for value in filter(replaced, sorted(kept)):
            none = self.spark.createDataFrame([], rest)
            none.coalesce(1).write.mode("overwrite").parquet(f"{self.path(name)}/{partition_by}={value}")

    def replace(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        """Replace a table with ``df``; rows it does not hold are gone.

        The table stays as it is until ``df`` has been computed in full.
        """
        if not self.exists(name):
            writer = (self.by_partition(df, partition_by) if partition_by else df).write.mode("overwrite")
            (writer.partitionBy(partition_by) if partition_by else writer).parquet(self.path(name))
        elif partition_by:
            self._swap(df, name, partition_by, lambda value: True)
        else:
            df.write.mode("overwrite").parquet(self._next(name))
            self.spark.read.schema(df.schema).parquet(self._next(name)).write.mode("overwrite").parquet(self.path(name))
            self.remove_own(self._next(name))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: str) -> None:
        """Replace only the ``partition_by`` partitions that ``df`` has rows for."""
        if self.exists(name):
            self._swap(df, name, partition_by, lambda value: False)
        else:
            self.replace(df, name, partition_by)

    def replace_range(self, df: DataFrame, name: str, partition_by: str, first: int, last: int | None = None) -> None:
        """Replace every stored row whose whole-number ``partition_by`` lies in [first, last] with ``df``.

        Only the partitions in the range are rewritten; one for which ``df`` has
        no rows is emptied.
        """
        if self.exists(name):
            self._swap(df, name, partition_by,
                       lambda value: value.isdigit() and first <= int(value) and (last is None or int(value) <= last))
        else:
            self.replace(df, name, partition_by)

    def append(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        """Append rows, creating the table if absent."""
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.path(name))

    def merge_upsert(self, updates: DataFrame, name: str, key="id", partition_by: str | None = "date_id") -> None:
        """Upsert by ``key`` (a column or a list): a stored row whose key is in ``updates`` is replaced, new
        keys are added, nothing is deleted.  Only the partitions holding a matched or new key are
        rewritten; an unpartitioned table is rewritten whole.

        Raises ``DuplicateKeyError`` before touching the table if ``updates`` holds a key twice.
        """
        keys = [key] if isinstance(key, str) else list(key)
        staging, staged = self._stage(updates, f"{name}-updates")
        try:
            dup = staged.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
            if dup:
                raise DuplicateKeyError(f"updates for {name} hold a repeated {', '.join(keys)}")
            if not self.exists(name):
                self.replace(staged, name, partition_by)
                return
            stored = self.read(name, staged.schema)
            update_keys = staged.select(*keys)
            if partition_by is None:
                kept = stored.join(update_keys, keys, "left_anti")
                self.replace(kept.select(*staged.columns).unionByName(staged), name)
                return
            matched = stored.select(*keys, partition_by).join(update_keys, keys, "left_semi").select(partition_by)
            touched = [r[0] for r in matched.union(staged.select(partition_by)).distinct().collect()]
            if not touched:
                return
            kept = stored.filter(F.col(partition_by).isin(touched)).join(update_keys, keys, "left_anti")
            emptied = set(map(str, touched))
            self._swap(kept.select(*staged.columns).unionByName(staged), name, partition_by, emptied.__contains__)
        finally:
            self.remove_own(staging)

    def insert_new(self, rows: DataFrame, name: str, key: str) -> None:
        """Add rows whose ``key`` the table does not hold yet; stored rows win."""
        if self.exists(name):
            rows = rows.join(self.read(name, rows.schema).select(key), key, "left_anti")
        self.append(rows, name)

    def sync_columns(self, name: str, schema: StructType, partition_by: str | None = None) -> bool:
        """Bring a stored table's columns in line with ``schema``.

        New columns are added as NULL, removed ones dropped and changed types
        cast; the table is rewritten once when anything differs.  Returns True
        when it was rewritten.
        """
        if not self.exists(name):
            return False
        stored = self.stored_columns(name)
        have = {f.name: f.dataType for f in stored.fields}
        # The partition column lives in folder names, which carry no type.
        typed = lambda fields: {f.name: None if f.name == partition_by else f.dataType for f in fields}
        if typed(stored.fields) == typed(schema.fields):
            return False
        df = self.spark.read.option("mergeSchema", "true").parquet(self.path(name))
        cols = [(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema.fields]
        self.replace(df.select(*cols), name, partition_by)
        return True
