"""Keeping the stored star schema current.

* ``full_refresh`` rebuilds every model from all raw history (the weekly run).
* ``incremental_refresh`` with ``mode='exact'`` (default) reads only the raw rows
  dated up to ``days`` days before the run date, or from the first row on that no
  refresh has read yet, if that is earlier, so missed nights are made up for.  The
  time up to which each raw table has been read is stored with the models.  It continues every change series from the last
  stored row before the cutoff, and replaces whole dates, so the store always
  equals a full rebuild.  When the ticker keys change it falls back to a full
  refresh, because stored facts point at those keys.
* ``mode='literal'`` is plain lookback-and-merge on ``id``:
  change series restart inside the window, keys that contain a measure leave
  stale rows behind, and the wallet reads prices by their open time.
* ``backfill`` rebuilds a closed date range plus the rows whose change figures
  depend on it.
* ``nightly_build`` picks full on Sundays and incremental otherwise.

Model tables are materialised one after the other and later models read the
stored earlier ones, so each shared sub-plan runs once.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from marketmart.functions.columns import CALENDAR_START, date_lit, ts_lit, utc_date
from marketmart.plans import models as M
from marketmart.plans.ingest import RAW_PARTITION, stored_schema
from marketmart.sources.raw import distinct_rows, scan_table
from marketmart.sources.schemas import MODEL_SCHEMAS, RAW_SCHEMAS
from marketmart.sources.store import TableStore

# Run time of the nightly build that follows the last poll day of the bundled data.
DEFAULT_NOW = dt.datetime(2024, 4, 1, 2, 0)
# Days of raw history an incremental run re-reads before its run date.
LOOKBACK_DAYS = 3

FACT_PARTITION = "date_id"
RAW_FEEDS = ("ticker_prices", "ticker_price_change", "account_snapshot")
# Stored with the models: the time of the latest row that refreshes have read of each raw table.
READ_MARKS = "raw_rows_read"
MARKS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("read_until", TimestampType())])


@dataclass
class RawTables:
    """Scans of the raw tables plus row filters; rows are made distinct by id on access.

    Filters are applied to the scan before the de-duplication so that they
    reach the Parquet reader.
    """

    spark: SparkSession
    scans: dict[str, DataFrame]
    filters: list = field(default_factory=list)
    first_day: dt.date | None = None

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "RawTables":
        names = ["ticker_prices", "ticker_price_change", "account_snapshot", "name_mapping"]
        return cls(spark, {n: scan_table(spark, tables_dir, n) for n in names})

    @classmethod
    def from_store(cls, spark: SparkSession, store: TableStore, names: DataFrame) -> "RawTables":
        """Raw tables kept in a store (as written by ingestion), with the given name seed."""
        scans = {}
        for n in RAW_FEEDS:
            scans[n] = store.read(n, stored_schema(n)) if store.exists(n) else spark.createDataFrame([], RAW_SCHEMAS[n])
        scans["name_mapping"] = names
        return cls(spark, scans)

    def where(self, cond) -> "RawTables":
        """Keep raw rows (not seed rows) for which ``cond(timestamp_column)`` holds."""
        return RawTables(self.spark, self.scans, self.filters + [cond], self.first_day)

    def since(self, day: dt.date) -> "RawTables":
        """Keep raw rows dated ``day`` or later; of tables stored by date, earlier folders are not read."""
        rows = self.where(lambda ts: ts >= ts_lit(day))
        rows.first_day = max(day, self.first_day or day)
        return rows

    def _rows(self, name: str) -> DataFrame:
        return distinct_rows(self.scan(name))

    @property
    def prices(self) -> DataFrame:
        return self._rows("ticker_prices")

    def scan(self, name: str) -> DataFrame:
        """Filtered rows with copies left in, for jobs that drop copies themselves (or need not)."""
        df = self.scans[name]
        if RAW_PARTITION in df.columns:
            df = (df.filter(F.col(RAW_PARTITION) >= date_lit(self.first_day)) if self.first_day else df).drop(RAW_PARTITION)
        for cond in self.filters:
            df = df.filter(cond(F.col("timestamp")))
        return df

    @property
    def price_scan(self) -> DataFrame:
        return self.scan("ticker_prices")

    @property
    def stats_scan(self) -> DataFrame:
        return self.scan("ticker_price_change")

    @property
    def balance_scan(self) -> DataFrame:
        return self.scan("account_snapshot")

    @property
    def stats(self) -> DataFrame:
        return self._rows("ticker_price_change")

    @property
    def balances(self) -> DataFrame:
        return self._rows("account_snapshot")

    @property
    def names(self) -> DataFrame:
        return self.scans["name_mapping"]


def lookback(df: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS, ts_col: str = "timestamp") -> DataFrame:
    """Rows dated on or after ``as_of - days`` (so ``days + 1`` calendar dates, no upper bound).

    Written as a timestamp bound so that it reaches the Parquet scan.
    """
    return df.filter(F.col(ts_col) >= ts_lit(as_of - dt.timedelta(days=days)))


def _key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def ensure_dim_date(store: TableStore) -> None:
    """Build the calendar once; later runs leave it alone."""
    if not store.exists("dim_date"):
        store.replace(M.dim_date(store.spark), "dim_date")


def _read(store: TableStore, name: str) -> DataFrame:
    return store.read(name, MODEL_SCHEMAS[name])


def _stored_holdings(store: TableStore) -> DataFrame:
    return _read(store, "fact_daily_tickers_quantity").select("symbol_id", "date_id", "quantity")


def wallet_from_store(store: TableStore, since_id: int | None = None, until_id: int | None = None) -> DataFrame:
    """Daily wallet values from the stored holdings and price facts, optionally for a date_id range."""
    hold, ftp = _stored_holdings(store), _read(store, "fact_ticker_prices")
    if since_id is not None:
        hold, ftp = hold.filter(F.col("date_id") >= since_id), ftp.filter(F.col("date_id") >= since_id)
    if until_id is not None:
        hold, ftp = hold.filter(F.col("date_id") <= until_id), ftp.filter(F.col("date_id") <= until_id)
    return M.daily_wallet(M.positions(hold, M.daily_avg_price(ftp)))


def _together(*steps) -> None:
    """Run independent write steps as concurrent Spark jobs (each from its own thread)."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for f in [pool.submit(step) for step in steps]:
            f.result()


def _unread(raw: RawTables, store: TableStore, now: dt.datetime) -> tuple[dt.date | None, DataFrame]:
    """The date of the first raw row later than all that earlier refreshes have read, and how far this one reads.

    Times outside the calendar or after ``now`` say nothing about what has been read.
    """
    marks = {}
    if store.exists(READ_MARKS):
        marks = {r["table_name"]: r["read_until"] for r in store.read(READ_MARKS, MARKS_SCHEMA).select(
            "table_name", F.col("read_until").cast("string").alias("read_until")).collect()}
    ts, parts = F.col("timestamp"), None
    for name in RAW_FEEDS:
        mark = F.greatest(ts_lit(CALENDAR_START), ts_lit(marks[name])) if marks.get(name) else ts_lit(CALENDAR_START)
        later = ts >= mark if not marks.get(name) else ts > mark
        rows = raw.since(dt.date.fromisoformat(marks[name][:10])) if marks.get(name) else raw
        row = rows.scan(name).filter(later).agg(F.min(ts).alias("first"), F.max(F.when(ts <= ts_lit(now), ts)).alias("last")).select(
            F.lit(name).alias("table_name"), utc_date("first").alias("first"),
            F.coalesce("last", ts_lit(marks[name]) if marks.get(name) else F.lit(None).cast("timestamp")).cast("string").alias("read_until"))
        parts = row if parts is None else parts.unionByName(row)
    found = parts.collect()
    read = store.spark.createDataFrame([(r["table_name"], r["read_until"]) for r in found], "table_name string, read_until string")
    return min((r["first"] for r in found if r["first"]), default=None), read.withColumn("read_until", F.col("read_until").cast("timestamp"))


def full_refresh(raw: RawTables, store: TableStore, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Rebuild and replace every model table from all rows of ``raw``; returns the stored wallet fact.

    The two facts that depend only on the tickers are written concurrently.
    What has been read is noted last: a build that was interrupted is followed by a full one.
    """
    ensure_dim_date(store)
    if store.exists(READ_MARKS):
        store.replace(store.spark.createDataFrame([], MARKS_SCHEMA), READ_MARKS)
    _, read = _unread(raw, store, now)
    store.replace(M.dim_tickers(raw.price_scan, raw.names, now), "dim_tickers")
    tickers = _read(store, "dim_tickers")
    holdings = M.daily_holdings(raw.balance_scan, tickers)
    _together(
        lambda: store.replace(M.fact_ticker_prices(raw.stats_scan, tickers, now), "fact_ticker_prices",
                              FACT_PARTITION),
        lambda: store.replace(M.fact_daily_tickers_quantity(holdings, now), "fact_daily_tickers_quantity",
                              FACT_PARTITION),
    )
    wallet = wallet_from_store(store)
    store.replace(M.fact_daily_account_value(wallet, now), "fact_daily_account_value")
    store.replace(read, READ_MARKS)
    return _read(store, "fact_daily_account_value")


def is_built(store: TableStore) -> bool:
    """True when the store holds every model a refresh updates."""
    return all(store.exists(n) for n in
               ["dim_tickers", "fact_ticker_prices", "fact_daily_tickers_quantity", "fact_daily_account_value"])


def _tickers_with_recent(raw_recent: RawTables, store: TableStore, now: dt.datetime) -> tuple[DataFrame, bool]:
    """The ticker dimension from the stored one plus recently seen symbols, and whether its keys changed."""
    stored = _read(store, "dim_tickers")
    known = stored.groupBy("symbol").agg(F.min("start_timestamp").alias("start_timestamp"))
    seen = known.unionByName(M.first_seen(raw_recent.price_scan))
    symbols = seen.groupBy("symbol").agg(F.min("start_timestamp").alias("start_timestamp"))
    fresh = M.dim_tickers_from_first_seen(symbols, raw_recent.names, now)
    a, b = fresh.select("id"), stored.select("id")
    changed = a.exceptAll(b).unionByName(b.exceptAll(a)).limit(1).count() > 0
    return fresh, changed


def _last_before(df: DataFrame, first_id: int, partition: list[str], value: str) -> DataFrame:
    """The last row before ``first_id`` of each series: it seeds the change of the next row."""
    before = df.filter(F.col("date_id") < first_id)
    if partition:
        return before.groupBy(*partition).agg(
            F.max("date_id").alias("date_id"), F.max_by(value, "date_id").alias(value))
    return before.orderBy(F.col("date_id").desc()).limit(1).select("date_id", value)


def incremental_refresh(raw: RawTables, store: TableStore, as_of: dt.date, now: dt.datetime = DEFAULT_NOW,
                        mode: str = "exact", days: int = LOOKBACK_DAYS, first_new: dt.date | None = None) -> DataFrame:
    """Refresh the facts from recent raw rows; see the module notes.

    ``first_new`` is the earliest date with new raw rows, where the caller
    knows it: an exact refresh then starts there at the latest.
    """
    if mode not in ("exact", "literal"):
        raise ValueError(f"unknown refresh mode {mode!r}")
    if not is_built(store):
        return full_refresh(raw, store, now)
    ensure_dim_date(store)
    cutoff = as_of - dt.timedelta(days=days)
    if mode == "literal":
        return _literal_refresh(raw, raw.since(cutoff), store, cutoff, now)
    if not store.exists(READ_MARKS) or store.read(READ_MARKS, MARKS_SCHEMA).isEmpty():
        return full_refresh(raw, store, now)
    unread, read = _unread(raw, store, now)
    cutoff = min(cutoff, unread or cutoff, first_new or cutoff)
    recent = raw.since(cutoff)

    tickers_new, changed = _tickers_with_recent(recent, store, now)
    if changed:
        return full_refresh(raw, store, now)
    store.replace(tickers_new, "dim_tickers")
    tickers = _read(store, "dim_tickers")
    cut = _key(cutoff)

    seed_q = _last_before(_stored_holdings(store), cut, ["symbol_id"], "quantity")
    holdings = M.daily_holdings(recent.balance_scan, tickers)
    _together(
        lambda: store.replace_range(M.fact_ticker_prices(recent.stats_scan, tickers, now), "fact_ticker_prices",
                                    FACT_PARTITION, cut),
        lambda: store.replace_range(M.fact_daily_tickers_quantity(holdings, now, seed_q),
                                    "fact_daily_tickers_quantity", FACT_PARTITION, cut),
    )

    stored_w = _read(store, "fact_daily_account_value")
    seed_w = _last_before(stored_w, cut, [], "wallet_value")
    fresh_w = M.fact_daily_account_value(wallet_from_store(store, since_id=cut), now, seed_w)
    store.replace(stored_w.filter(F.col("date_id") < cut).unionByName(fresh_w), "fact_daily_account_value")
    store.replace(read, READ_MARKS)
    return _read(store, "fact_daily_account_value")


def _merge_unpartitioned(store: TableStore, name: str, updates: DataFrame, key: str = "id") -> None:
    stored = _read(store, name)
    store.replace(stored.join(updates.select(key), key, "left_anti").unionByName(updates), name)


def _literal_refresh(raw: RawTables, recent: RawTables, store: TableStore, cutoff: dt.date,
                     now: dt.datetime) -> DataFrame:
    """Plain lookback-and-merge: no seeds, merge on id, wallet prices selected by open time."""
    store.replace(M.dim_tickers(raw.price_scan, raw.names, now), "dim_tickers")
    tickers = _read(store, "dim_tickers")
    store.merge_upsert(M.fact_ticker_prices(recent.stats_scan, tickers, now), "fact_ticker_prices", "id", FACT_PARTITION)
    holdings = M.daily_holdings(recent.balance_scan, tickers)
    store.merge_upsert(M.fact_daily_tickers_quantity(holdings, now), "fact_daily_tickers_quantity", "id",
                       FACT_PARTITION)
    prices = _read(store, "fact_ticker_prices").filter(utc_date("open_time") >= date_lit(cutoff))
    wallet = M.daily_wallet(M.positions(holdings, M.daily_avg_price(prices)))
    _merge_unpartitioned(store, "fact_daily_account_value", M.fact_daily_account_value(wallet, now))
    return _read(store, "fact_daily_account_value")


def _first_after(df: DataFrame, last_id: int, partition: list[str], value: str) -> DataFrame:
    after = df.filter(F.col("date_id") > last_id)
    if partition:
        return after.groupBy(*partition).agg(
            F.min("date_id").alias("date_id"), F.min_by(value, "date_id").alias(value))
    return after.orderBy("date_id").limit(1).select("date_id", value)


def backfill(raw: RawTables, store: TableStore, start: dt.date, end: dt.date,
             now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Rebuild the facts dated in [start, end] and the first stored row after the range of every series.

    Only raw rows dated in the range are read.  The calendar is left alone.
    Falls back to a full refresh when the ticker keys change.
    """
    if not is_built(store):
        return full_refresh(raw, store, now)
    end_excl = end + dt.timedelta(days=1)
    ranged = raw.where(lambda ts: (ts >= ts_lit(start)) & (ts < ts_lit(end_excl)))
    tickers_new, changed = _tickers_with_recent(ranged, store, now)
    if changed:
        return full_refresh(raw, store, now)
    store.replace(tickers_new, "dim_tickers")
    tickers = _read(store, "dim_tickers")
    lo, hi = _key(start), _key(end)

    def prices() -> None:
        store.replace_range(M.fact_ticker_prices(ranged.stats_scan, tickers, now), "fact_ticker_prices",
                            FACT_PARTITION, lo, hi)

    def quantities() -> None:
        stored_q = _stored_holdings(store)
        seed_q = _last_before(stored_q, lo, ["symbol_id"], "quantity")
        after_q = _first_after(stored_q, hi, ["symbol_id"], "quantity")
        holdings = M.daily_holdings(ranged.balance_scan, tickers)
        # Staged, since the two writes below change the tables that it is made from.
        staging, rebuilt_q = store.staged(M.fact_daily_tickers_quantity(holdings.unionByName(after_q), now, seed_q),
                                          "rebuilt-quantities")
        store.replace_range(rebuilt_q.filter(F.col("date_id").between(lo, hi)), "fact_daily_tickers_quantity",
                            FACT_PARTITION, lo, hi)
        store.merge_upsert(rebuilt_q.filter(F.col("date_id") > hi), "fact_daily_tickers_quantity", "id", FACT_PARTITION)
        store.remove_own(staging)

    _together(prices, quantities)
    in_range = F.col("date_id").between(lo, hi)

    stored_w = _read(store, "fact_daily_account_value")
    seed_w = _last_before(stored_w, lo, [], "wallet_value")
    after_w = _first_after(stored_w, hi, [], "wallet_value")
    wallet = wallet_from_store(store, since_id=lo, until_id=hi).unionByName(after_w)
    fresh_w = M.fact_daily_account_value(wallet, now, seed_w)
    kept = stored_w.filter(~in_range).join(after_w.select("date_id"), "date_id", "left_anti")
    store.replace(kept.unionByName(fresh_w), "fact_daily_account_value")
    return _read(store, "fact_daily_account_value")


def load_seed(names: DataFrame, store: TableStore) -> None:
    """Replace the stored name seed with the hand-kept list, rows exactly as given."""
    store.replace(names.select("full_name", "abbreviation"), "name_mapping")


def nightly_build(raw: RawTables, store: TableStore, as_of: dt.date, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The daily model run: seed, calendar, then full on Sundays (or an empty store), incremental otherwise."""
    load_seed(raw.names, store)
    raw = RawTables(raw.spark, {**raw.scans, "name_mapping": store.read("name_mapping")}, raw.filters)
    ensure_dim_date(store)
    if as_of.weekday() == 6 or not is_built(store):
        return full_refresh(raw, store, now)
    return incremental_refresh(raw, store, as_of, now, mode="exact")


def replay(raw: RawTables, store: TableStore, first: dt.date, last: dt.date, hour: int = 2) -> DataFrame:
    """Run the nightly build for each day from ``first`` to ``last`` in order.

    The run of day D sees only raw rows with a timestamp before D at ``hour``:00,
    stands in for what had arrived by then, and uses that moment as its ``now``.
    """
    day = first
    out = None
    while day <= last:
        now = dt.datetime.combine(day, dt.time(hour))
        seen = raw.where(lambda ts, n=now: ts < ts_lit(n))
        out = nightly_build(seen, store, day, now)
        day += dt.timedelta(days=1)
    return out

