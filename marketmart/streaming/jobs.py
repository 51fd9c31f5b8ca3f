"""Structured Streaming versions of the feed jobs.

Every job reads its table as a file stream (any split into files, restarted
from its checkpoint at will) and drains it with an ``availableNow`` trigger
by default; a long-running deployment passes a processing-time trigger.

Retried inserts share an id and an event time.  Each micro-batch is held
against the stored rows of its days, so a copy is dropped however late it
arrives, no state grows with the stream, and rows with an old event time are
never dropped as late.

Aggregating jobs keep the distinct rows and rebuild the days that a
micro-batch touches from them, so replaying a micro-batch after a failure
writes the same rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from marketmart.functions.columns import exact_mean, utc_date
from marketmart.plans import refresh as R
from marketmart.plans.ingest import ingest
from marketmart.plans.market import hourly_bars
from marketmart.plans.quality import status_counts
from marketmart.session import new_run_dir, use_utc
from marketmart.sources.raw import table_path
from marketmart.sources.schemas import RAW_SCHEMAS
from marketmart.sources.store import TableStore

# The partition of stored rows: their UTC day, and this one for rows without a time.
DAY, NO_DAY = "stored_day", dt.date(1970, 1, 1)


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream: ``source`` is a folder of Parquet files or a tables folder holding
    ``<name>.parquet`` (a file or a folder)."""
    use_utc(spark)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source if source.rstrip("/").endswith(name) else table_path(source, name) + "*"
    return reader.parquet(path)


def store_new_rows(store: TableStore, name: str, batch: DataFrame, key: str = "id", time: str = "timestamp") -> DataFrame:
    """Append the rows of ``batch`` whose ``key`` is not stored yet; returns all stored rows of the batch's days."""
    rows = batch.withColumn(DAY, F.coalesce(utc_date(time), F.lit(NO_DAY)))
    schema = StructType([*batch.schema.fields, StructField(DAY, DateType())])
    days = F.col(DAY).isin([r[0] for r in rows.select(DAY).distinct().collect()])
    new = rows.dropDuplicates([key])
    if store.exists(name):
        new = new.join(store.read(name, schema).filter(days).select(key), key, "left_anti").select(*rows.columns)
    store.append(store.by_partition(new, DAY), name, DAY)
    return store.read(name, schema).filter(days)


def _run(query_builder, checkpoint: str, trigger: dict | None):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    return q


def _upsert_batches(store: TableStore, name: str, keys: list[str], finish: Callable[[DataFrame], DataFrame],
                    partition_by: str | None = None):
    def write(batch: DataFrame, _batch_id: int) -> None:
        store.merge_upsert(finish(batch), name, keys, partition_by)
    return write


def _daily_batches(store: TableStore, source_name: str, name: str, summarise: Callable[[DataFrame], DataFrame],
                   key: str = "id", time: str = "timestamp"):
    """Keep the distinct rows of a stream, and a table of summaries rebuilt for the days that a batch touches."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        store.overwrite_partitions(summarise(store_new_rows(store, source_name, batch, key, time)), name, DAY)
    return write


def _paths(spark: SparkSession, out_root: str | None, purpose: str) -> tuple[str, str]:
    root = out_root or new_run_dir(spark, purpose)
    return root, f"{root}/_checkpoint"


def stream_dedupe_ticker_prices(spark: SparkSession, source: str, out_root: str | None = None,
                                max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Store every distinct price row once."""
    root, ck = _paths(spark, out_root, "dedupe-prices")
    store = TableStore(spark, root)
    rows = stream_table(spark, source, "ticker_prices", max_files_per_trigger)
    _run(rows.writeStream.foreachBatch(lambda batch, _: store_new_rows(store, "ticker_prices", batch)), ck, trigger)
    return store.read("ticker_prices", RAW_SCHEMAS["ticker_prices"])


def stream_latest_prices(spark: SparkSession, source: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep a table of each symbol's latest price (greatest timestamp, then greatest price)."""
    root, ck = _paths(spark, out_root, "latest-prices")
    rows = stream_table(spark, source, "ticker_prices", max_files_per_trigger).filter(
        F.col("symbol").isNotNull() & F.col("price").isNotNull())
    latest = rows.groupBy("symbol").agg(F.max(F.struct("timestamp", "price")).alias("m"))
    store = TableStore(spark, root)

    def finish(b: DataFrame) -> DataFrame:
        return b.select("symbol", F.col("m.price").alias("price"), F.col("m.timestamp").alias("timestamp"))

    _run(latest.writeStream.outputMode("update")
         .foreachBatch(_upsert_batches(store, "latest_prices", ["symbol"], finish)), ck, trigger)
    return store.read("latest_prices", StructType.fromDDL("symbol string, price double, timestamp timestamp"))


def stream_hourly_price_bars(spark: SparkSession, source: str, out_root: str | None = None,
                             max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Hourly OHLC bars from the streaming feed; a late row revises its bar."""
    root, ck = _paths(spark, out_root, "hourly-bars")
    store = TableStore(spark, root)

    def bars(rows: DataFrame) -> DataFrame:
        return (hourly_bars(rows.filter(F.col("symbol").isNotNull() & F.col("price").isNotNull()))
                .withColumn(DAY, F.coalesce(F.to_date("hour_start"), F.lit(NO_DAY))))

    _run(stream_table(spark, source, "ticker_prices", max_files_per_trigger).writeStream
         .foreachBatch(_daily_batches(store, "ticker_prices", "hourly_bars", bars)), ck, trigger)
    return store.read("hourly_bars", StructType.fromDDL(
        "symbol string, hour_start timestamp, open double, high double, low double, close double, ticks bigint"))


def stream_daily_holdings(spark: SparkSession, source: str, out_root: str | None = None,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Average daily holding per asset (mean free + mean locked over positive balances), kept current."""
    root, ck = _paths(spark, out_root, "daily-holdings")
    store = TableStore(spark, root)

    def holdings(rows: DataFrame) -> DataFrame:
        held = rows.filter(F.col("asset").isNotNull() & ((F.col("free") > 0) | (F.col("locked") > 0)))
        return (held.groupBy("asset", utc_date("timestamp").alias("date"))
                .agg((exact_mean("free") + exact_mean("locked")).alias("quantity"), F.count(F.lit(1)).alias("polls"))
                .withColumn(DAY, F.coalesce("date", F.lit(NO_DAY))))

    _run(stream_table(spark, source, "account_snapshot", max_files_per_trigger).writeStream
         .foreachBatch(_daily_batches(store, "account_snapshot", "daily_holdings", holdings)), ck, trigger)
    return store.read("daily_holdings", StructType.fromDDL("asset string, date date, quantity double, polls bigint"))


def stream_response_status(spark: SparkSession, source: str, out_root: str | None = None,
                           max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Responses by day, endpoint and status, kept current; a response delivered twice counts once."""
    root, ck = _paths(spark, out_root, "response-status")
    store = TableStore(spark, root)

    def counts(rows: DataFrame) -> DataFrame:
        return status_counts(rows).withColumn(DAY, F.coalesce("date", F.lit(NO_DAY)))

    _run(stream_table(spark, source, "landed_responses", max_files_per_trigger).writeStream
         .foreachBatch(_daily_batches(store, "landed_responses", "response_status", counts, "response_id", "fetched_at")),
         ck, trigger)
    return store.read("response_status", StructType.fromDDL(
        "date date, endpoint string, status int, responses bigint, bad_schedule bigint, null_body bigint"))


def stream_ingest_responses(spark: SparkSession, source: str, out_root: str | None = None,
                            max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Ingest landed responses continuously into the raw tables, with a per-response report.

    Each micro-batch stages its new rows, records its report (first write of
    a response wins), then appends; a retried batch skips the ids already
    stored, so every row lands once.
    """
    root, ck = _paths(spark, out_root, "stream-ingest")
    store = TableStore(spark, f"{root}/raw")
    reports = TableStore(spark, f"{root}/reports")
    responses = stream_table(spark, source, "landed_responses", max_files_per_trigger)

    def batch(b: DataFrame, _batch_id: int) -> None:
        # A response's rows have ids of their own, so one delivered again later adds nothing.
        ingest(spark, b.dropDuplicates(["response_id"]), store, before_commit=lambda rep: reports.insert_new(rep, "ingest_report", "response_id"),
               keep_staged=False)

    _run(responses.writeStream.foreachBatch(batch), ck, trigger)
    return reports.read("ingest_report", StructType.fromDDL(
        "response_id string, target_table string, outcome string, rows_loaded bigint, error string"))


def stream_refresh_marts(spark: SparkSession, source: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None,
                         now=R.DEFAULT_NOW) -> DataFrame:
    """Keep the mart current from streaming responses: each micro-batch is ingested into the raw
    tables, then the exact incremental refresh revises the days from the batch's first fetch date or the
    lookback on, whichever is earlier (a full build on the first batch).  The name seed is read from ``source``;
    ``now`` is the run time stamped on rebuilt rows."""
    root, ck = _paths(spark, out_root, "stream-refresh")
    raw_store, mart = TableStore(spark, f"{root}/raw"), TableStore(spark, f"{root}/mart")
    names = spark.read.schema(RAW_SCHEMAS["name_mapping"]).parquet(table_path(source, "name_mapping"))
    R.load_seed(names, mart)
    responses = stream_table(spark, source, "landed_responses", max_files_per_trigger)

    def batch(b: DataFrame, _batch_id: int) -> None:
        ingest(spark, b.dropDuplicates(["response_id"]), raw_store, keep_staged=False)
        first, last = b.agg(F.min(utc_date("fetched_at")), F.max(utc_date("fetched_at"))).first()
        if last is None:
            return
        raw = R.RawTables.from_store(spark, raw_store, mart.read("name_mapping"))
        R.incremental_refresh(raw, mart, last, now, first_new=first)

    _run(responses.writeStream.foreachBatch(batch), ck, trigger)
    return mart.read("fact_daily_account_value", R.MODEL_SCHEMAS["fact_daily_account_value"])
