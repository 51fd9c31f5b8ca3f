"""Shared pieces of the corpus operators: table reading, lineage cuts and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.session import new_run_dir
from marketmart.sources.raw import table_path

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: later steps neither repeat the work nor depend on
    the executors that did it.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the group, in order of (bucket, order).

    One window over a whole group would put a hot group into one task.  Here the
    window covers one (group, bucket) at a time; the buckets' totals, one row
    each, are summed apart and added.  ``group`` and ``bucket`` must not be null.
    """
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    base = (rows.groupBy(group, bucket).agg(F.sum("_value").alias("_total"))
            .select(group, bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base")))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(base, [group, bucket])
            .withColumn(name, (F.col("_inside") + F.col("_base")).cast("long"))
            .drop("_value", "_inside", "_base"))
