"""Reading the raw tables and the name seed.

A raw table is a Parquet file or folder named ``<table>.parquet`` inside a
tables folder.  Columns are read with the fixed schema, so a projection reads
only the columns it needs and filters on ``timestamp`` reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions.columns import ts_lit
from marketmart.session import use_utc
from marketmart.sources.schemas import RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw table (or the seed) by name with its declared schema."""
    use_utc(spark)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def scan_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rows of a raw table or the seed from files of their own, with the declared schema.

    ``.csv`` files have a header, ``.json`` and ``.jsonl`` files an object on each line;
    other paths hold Parquet.
    """
    use_utc(spark)
    reader, ending = spark.read.schema(RAW_SCHEMAS[name]), path.rstrip("/").rsplit(".", 1)[-1].lower()
    if ending == "csv":
        return reader.csv(path, header=True, enforceSchema=False)
    return reader.json(path) if ending in ("json", "jsonl") else reader.parquet(path)


def scan_columns(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read only ``columns`` of a raw table, typed by its declared schema (a pruned scan)."""
    use_utc(spark)
    schema = RAW_SCHEMAS[name]
    fields = [f for f in schema.fields if f.name in columns]
    return spark.read.schema(type(schema)(fields)).parquet(table_path(tables_dir, name))


def distinct_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per id.  Rows sharing an id are copies of one retried insert.

    This is a hash aggregation on the id: partial aggregation runs before the
    shuffle, and ids (UUID text) spread evenly over partitions.
    """
    return df.dropDuplicates([key])


def raw_rows(spark: SparkSession, tables_dir: str, name: str, since: dt.date | None = None,
             before: dt.date | None = None) -> DataFrame:
    """Distinct rows of a raw table, optionally limited to UTC dates in [since, before).

    The date limits are written as timestamp bounds so that Parquet row groups
    outside them are skipped.
    """
    df = scan_table(spark, tables_dir, name)
    ts = "fetched_at" if name == "landed_responses" else "timestamp"
    if since is not None:
        df = df.filter(F.col(ts) >= ts_lit(since))
    if before is not None:
        df = df.filter(F.col(ts) < ts_lit(before))
    return distinct_rows(df, "response_id" if name == "landed_responses" else "id")
