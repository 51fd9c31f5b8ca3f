"""Streams equal their batch jobs whatever the micro-batch split, across a stop and restart."""

import os
import tempfile

import pytest

from marketmart.plans import ingest, market, quality
from marketmart.sources.schemas import RAW_SCHEMAS
from marketmart.streaming import jobs as streams
from marketmart.plans import sql as oracle
from tests.conftest import assert_same_rows, duck


def _split(spark, tables_dir, name, parts):
    """Copy a table into ``parts`` files in two folders: the first half, then all of it."""
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(os.path.join(tables_dir, f"{name}.parquet"))
    pieces = df.randomSplit([1.0] * parts, seed=7)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, name)
    for i, piece in enumerate(pieces):
        # Repeat the first piece's rows in a later file: a retried delivery in another micro-batch.
        if i == parts - 1:
            piece = piece.unionByName(pieces[0])
        piece.coalesce(1).write.mode("append").parquet(src)
    return src


def _run_twice(job, spark, src):
    """Drain the stream with one file per micro-batch, stop, then run again from the checkpoint."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job(spark, src, out, max_files_per_trigger=1)
    return job(spark, src, out, max_files_per_trigger=1)


@pytest.mark.parametrize("job,batch,table", [
    (streams.stream_dedupe_ticker_prices, lambda s, d: s.read.parquet(os.path.join(d, "ticker_prices.parquet"))
     .dropDuplicates(["id"]), "ticker_prices"),
    (streams.stream_latest_prices, market.latest_price_per_symbol, "ticker_prices"),
    (streams.stream_hourly_price_bars, market.hourly_price_bars, "ticker_prices"),
    (streams.stream_response_status, quality.response_status_daily, "landed_responses"),
])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stream_equals_batch(spark, data_dir, tables, job, batch, table):
    folder = os.path.join(data_dir, tables)
    src = _split(spark, folder, table, 4)
    assert_same_rows(_run_twice(job, spark, src), batch(spark, folder))


def test_stream_daily_holdings(spark, sf0001):
    src = _split(spark, sf0001, "account_snapshot", 3)
    got = _run_twice(streams.stream_daily_holdings, spark, src)
    assert_same_rows(got, duck(sf0001).sql(oracle.statement("daily_holdings_by_asset")))


def test_stream_ingest_equals_batch(spark, sf0001):
    src = _split(spark, sf0001, "landed_responses", 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams.stream_ingest_responses(spark, src, out, max_files_per_trigger=1)
    got = streams.stream_ingest_responses(spark, src, out, max_files_per_trigger=1)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = ingest.ingest_landed_responses(spark, sf0001, store)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    for t in ["ticker_prices", "ticker_price_change", "account_snapshot"]:
        a = spark.read.parquet(f"{out}/raw/{t}").drop("ingest_date")
        b = spark.read.parquet(f"{store}/{t}").drop("ingest_date")
        assert a.count() == b.count() and a.exceptAll(b).count() == 0
