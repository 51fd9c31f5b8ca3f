"""Cases in which rows, days or tables could be lost.  All input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from marketmart.plans import refresh as R
from marketmart.plans.ingest import commit_rows, new_rows
from marketmart.plans.market import price_feed_gaps, top_volume_daily
from marketmart.sources.responses import BALANCE_ENDPOINT, PRICE_ENDPOINT, check_responses
from marketmart.sources.schemas import RAW_SCHEMAS
from marketmart.sources.store import TableStore
from marketmart.streaming.jobs import stream_dedupe_ticker_prices, stream_hourly_price_bars, stream_refresh_marts
from tests.conftest import assert_same_rows


def _table(spark, rows):
    return spark.createDataFrame(rows, "id string, date_id long, v int")


def test_a_failed_build_leaves_the_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(_table(spark, [("a", 20240101, 1)]), "t", "date_id")
    with pytest.raises(Exception):
        store.replace(_table(spark, [("b", 20240101, 2)]).withColumn("v", F.raise_error(F.lit("no")).cast("int")), "t", "date_id")
    assert [r["id"] for r in store.read("t").collect()] == ["a"]


def test_an_emptied_date_and_a_moved_key(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [("a", 20240101, 1), ("b", 20240102, 2), ("c", 20240103, 3)]
    store.replace(_table(spark, rows), "t", "date_id")
    schema = _table(spark, []).schema
    store.replace_range(_table(spark, [("d", 20240103, 4)]), "t", "date_id", 20240102)
    assert_same_rows(store.read("t", schema), _table(spark, [rows[0], ("d", 20240103, 4)]))
    store.merge_upsert(_table(spark, [("a", 20240105, 5)]), "t")
    assert_same_rows(store.read("t", schema), _table(spark, [("a", 20240105, 5), ("d", 20240103, 4)]))
    assert not store.sync_columns("t", schema, "date_id")


def test_missed_nights_are_made_up_for(spark, sf0001, scratch):
    raw = R.RawTables.load(spark, sf0001)
    store, full = TableStore(spark, f"{scratch}/a"), TableStore(spark, f"{scratch}/b")
    early = raw.where(lambda ts: ts < F.lit("2024-03-10").cast("timestamp"))
    R.full_refresh(early, store)
    got = R.incremental_refresh(raw, store, dt.date(2024, 3, 31))
    assert_same_rows(got, R.full_refresh(raw, full))


def test_a_refresh_leaves_out_earlier_folders(spark, scratch):
    """Stored rows since a day: all from its midnight on, copies too, none without a time, and only from folders that can hold them."""
    times = [None, dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 5), dt.datetime(2024, 1, 2, 5), dt.datetime(2024, 1, 3)]
    rows = spark.createDataFrame([(str(t), None, 1.0, t) for t in times], RAW_SCHEMAS["ticker_prices"])
    store = TableStore(spark, scratch)
    commit_rows(store, "ticker_prices", new_rows(store, "ticker_prices", rows))
    raw = R.RawTables.from_store(spark, store, spark.createDataFrame([], RAW_SCHEMAS["name_mapping"]))
    assert_same_rows(raw.price_scan, rows)
    recent = raw.since(dt.date(2024, 1, 1)).since(dt.date(2024, 1, 2)).where(lambda ts: ts < F.lit("2024-01-03").cast("timestamp")).price_scan
    assert_same_rows(recent, rows.filter("date(timestamp) = '2024-01-02'"))
    assert re.search(r"PartitionFilters: \[[^]]*ingest_date#\d+ >= 2024-01-02", recent._jdf.queryExecution().executedPlan().toString())
    assert raw.since(dt.date(2024, 1, 2)).balance_scan.isEmpty()


def _prices(spark, rows):
    return spark.createDataFrame([(i, "VEXUSDQ", p, dt.datetime(2024, 1, d, h)) for i, p, d, h in rows], RAW_SCHEMAS["ticker_prices"])


def test_a_copy_in_a_later_run_is_dropped(spark, scratch):
    source = f"{scratch}/ticker_prices"
    _prices(spark, [("a", 1.0, 1, 5), ("b", 2.0, 1, 5)]).write.parquet(source)
    for job in (stream_dedupe_ticker_prices, stream_hourly_price_bars):
        job(spark, source, f"{scratch}/{job.__name__}")
    _prices(spark, [("a", 1.0, 1, 5), ("c", 3.0, 1, 5)]).write.mode("append").parquet(source)
    rows = stream_dedupe_ticker_prices(spark, source, f"{scratch}/stream_dedupe_ticker_prices")
    assert sorted(r["id"] for r in rows.collect()) == ["a", "b", "c"]
    assert [r["ticks"] for r in stream_hourly_price_bars(spark, source, f"{scratch}/stream_hourly_price_bars").collect()] == [3]


@pytest.mark.parametrize("endpoint, table, body, outcome", [
    (PRICE_ENDPOINT, "ticker_prices", '[{"symbol":"A","price":"1.5"}]', "loaded"),
    (PRICE_ENDPOINT, "ticker_prices", '[{"symbol":"A","price":"1.5"}] oops', "bad_rows"),
    (PRICE_ENDPOINT, "ticker_prices", '[{"symbol":"A","price":"1.5d"}]', "bad_rows"),
    (BALANCE_ENDPOINT, "account_snapshot", '{"snapshotVos":[]}', "loaded"),
    (BALANCE_ENDPOINT, "account_snapshot", '{"snapshotVos":[{"data":{"balances":"none"}}]}', "bad_rows"),
    (BALANCE_ENDPOINT, "account_snapshot", '{"snapshotVos":[{"data":{}}]}', "bad_rows"),
])
def test_responses_are_checked_strictly(spark, endpoint, table, body, outcome):
    schedule = "every_30_min" if endpoint == PRICE_ENDPOINT else "2_times_a_day"
    row = spark.createDataFrame([("r", schedule, endpoint, 200, dt.datetime(2024, 1, 1), body)], RAW_SCHEMAS["landed_responses"])
    assert [r["outcome"] for r in check_responses(row, table).collect()] == [outcome]


def test_a_gap_within_a_day_is_found(spark, scratch):
    _prices(spark, [("a", 1.0, 1, 1), ("b", 1.0, 1, 20), ("c", 1.0, 1, 21)]).write.parquet(f"{scratch}/ticker_prices.parquet")
    assert [r["gap_seconds"] for r in price_feed_gaps(spark, scratch, 6).collect()] == [19 * 3600]


def test_a_day_without_volume_has_no_shares(spark, scratch):
    row = {f.name: None for f in RAW_SCHEMAS["ticker_price_change"]} | {
        "id": "a", "symbol": "VEXUSDQ", "quoteVolume": 0.0, "timestamp": dt.datetime(2024, 1, 1)}
    spark.createDataFrame([row], RAW_SCHEMAS["ticker_price_change"]).write.parquet(f"{scratch}/ticker_price_change.parquet")
    assert [r["share"] for r in top_volume_daily(spark, scratch).collect()] == [None]


def test_a_stream_in_time_order_keeps_every_day(spark, sf0001, scratch):
    names = spark.read.parquet(f"{sf0001}/name_mapping.parquet")
    rows = spark.read.parquet(f"{sf0001}/landed_responses.parquet")
    names.write.parquet(f"{scratch}/in/name_mapping.parquet")
    for first, end in (("1900-01-01", "2024-01-25"), ("2024-01-25", "2024-02-25"), ("2024-02-25", "2100-01-01")):
        part = rows.filter(F.col("fetched_at").between(F.lit(first).cast("timestamp"), F.lit(end).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in/landed_responses.parquet")
        got = stream_refresh_marts(spark, f"{scratch}/in", f"{scratch}/out")
    stored = R.RawTables.from_store(spark, TableStore(spark, f"{scratch}/out/raw"), names)
    want = R.full_refresh(stored, TableStore(spark, f"{scratch}/full"))
    assert_same_rows(got, want)


def test_an_interrupted_replacement_is_finished(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.replace(_table(spark, [("a", 1, 1)]), "t")
    written = []

    def stop_at_second_write(self, path, *args, write=DataFrameWriter.parquet, **kwargs):
        written.append(path)
        if len(written) == 2:
            self.save(f"{path}/_half")  # the stored table is gone and only part of the new one is there
            raise InterruptedError
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(DataFrameWriter, "parquet", stop_at_second_write)
        os.remove(f"{scratch}/t/_SUCCESS")
        m.setattr(store, "exists", lambda name: True)
        store.replace(_table(spark, [("b", 2, 2)]), "t")
    again = TableStore(spark, scratch)
    assert again.exists("t") and [r["id"] for r in again.read("t").collect()] == ["b"]


def test_a_table_is_rebuilt_from_itself(spark, scratch):
    store = TableStore(spark, scratch)
    rows = _table(spark, [("a", 20240101, 1), ("b", 20240102, 2), ("c", 20240103, 3)])
    for name, partition in (("flat", None), ("dated", "date_id")):
        store.replace(rows, name, partition)
        stored = store.read(name, rows.schema)
        store.replace(stored.filter("v > 1").withColumn("v", F.col("v") * 10), name, partition)
        assert_same_rows(store.read(name, rows.schema), _table(spark, [("b", 20240102, 20), ("c", 20240103, 30)]))


@pytest.mark.parametrize("built_before", ["2024-03-30", "2024-03-27", "2024-03-15"])
def test_a_refresh_starts_at_the_lookback_or_the_first_unread_row(spark, sf001, scratch, built_before):
    raw, store = R.RawTables.load(spark, sf001), TableStore(spark, scratch)
    R.full_refresh(raw.where(lambda ts: ts < F.lit(built_before).cast("timestamp")), store)
    later = dt.datetime(2024, 4, 2, 2)
    R.incremental_refresh(raw, store, dt.date(2024, 3, 30), later)
    rebuilt = store.read("fact_ticker_prices").filter(F.col("updated_timestamp") == F.lit(later.isoformat()).cast("timestamp"))
    start = F.lit(min(built_before, "2024-03-27")).cast("timestamp")
    want = raw.stats_scan.filter(F.col("timestamp") >= start).agg(F.min(F.to_date("timestamp"))).first()[0]
    assert rebuilt.agg(F.min("date_id")).first()[0] == int(want.strftime("%Y%m%d"))
