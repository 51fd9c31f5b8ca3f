"""Runnable model jobs.  Each takes a session and the folder of raw tables.

A job writes into a store (by default a new folder under the cluster's shared
``spark.checkpoint.dir``) and returns what it stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.plans import models as M
from marketmart.plans import refresh as R
from marketmart.plans.refresh import DEFAULT_NOW, RawTables
from marketmart.session import new_run_dir
from marketmart.sources.raw import scan_table
from marketmart.sources.schemas import MODEL_SCHEMAS
from marketmart.sources.store import TableStore


def _store(spark: SparkSession, store_root: str | None, purpose: str) -> TableStore:
    return TableStore(spark, store_root or new_run_dir(spark, purpose))


def build_dim_tickers(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Replace the stored ticker dimension with one built from all price rows."""
    raw, store = RawTables.load(spark, tables_dir), _store(spark, store_root, "dim-tickers")
    store.replace(M.dim_tickers(raw.price_scan, raw.names, now), "dim_tickers")
    return store.read("dim_tickers", MODEL_SCHEMAS["dim_tickers"])


def _build_upto(spark: SparkSession, tables_dir: str, store_root: str | None, now: dt.datetime,
                last: str) -> DataFrame:
    """Build one model in a single plan and write only it.

    The upstream models are composed in memory: the ticker dimension is
    cached (small; its materialised size decides the broadcast), the facts
    feeding the target are not stored, so the raw tables are read once.
    """
    raw, store = RawTables.load(spark, tables_dir), _store(spark, store_root, last.replace("_", "-"))
    tickers = M.dim_tickers(raw.price_scan, raw.names, now).cache()
    tickers.count()
    try:
        if last == "fact_ticker_prices":
            store.replace(M.fact_ticker_prices(raw.stats_scan, tickers, now), last, R.FACT_PARTITION)
        elif last == "fact_daily_tickers_quantity":
            holdings = M.daily_holdings(raw.balance_scan, tickers)
            store.replace(M.fact_daily_tickers_quantity(holdings, now), last, R.FACT_PARTITION)
        else:
            holdings = M.daily_holdings(raw.balance_scan, tickers)
            prices = M.daily_avg_price(M.fact_ticker_prices(raw.stats_scan, tickers, now))
            wallet = M.daily_wallet(M.positions(holdings, prices))
            store.replace(M.fact_daily_account_value(wallet, now), last)
    finally:
        tickers.unpersist()
    return store.read(last, MODEL_SCHEMAS[last])


def build_fact_ticker_prices(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                             now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Write the 24-hour price fact, partitioned by date, built in one plan from the raw tables."""
    return _build_upto(spark, tables_dir, store_root, now, "fact_ticker_prices")


def build_fact_daily_tickers_quantity(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                                      now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Write the daily holdings fact, partitioned by date, built in one plan from the raw tables."""
    return _build_upto(spark, tables_dir, store_root, now, "fact_daily_tickers_quantity")


def build_fact_daily_account_value(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                                   now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The flagship: write the daily portfolio value with its changes, built in one plan from the raw tables."""
    return _build_upto(spark, tables_dir, store_root, now, "fact_daily_account_value")


def full_refresh_marts(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The weekly rebuild of every model table from all raw history."""
    return R.full_refresh(RawTables.load(spark, tables_dir), _store(spark, store_root, "full-refresh"), now)


def incremental_refresh_exact(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                              as_of: dt.date = dt.date(2024, 3, 30), now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The exact daily refresh of the mart stored at ``store_root`` (a full build when it is empty)."""
    raw, store = RawTables.load(spark, tables_dir), _store(spark, store_root, "incremental-exact")
    return R.incremental_refresh(raw, store, as_of, now, mode="exact")


def incremental_refresh_literal(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                                as_of: dt.date = dt.date(2024, 3, 30),
                                now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Plain lookback-and-merge refresh on id, stale rows and restarted changes included."""
    raw, store = RawTables.load(spark, tables_dir), _store(spark, store_root, "incremental-literal")
    return R.incremental_refresh(raw, store, as_of, now, mode="literal")


def nightly_model_build(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                        as_of: dt.date = dt.date(2024, 4, 1), now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The 02:00 model run: full on Sundays or on an empty store, exact incremental otherwise."""
    raw, store = RawTables.load(spark, tables_dir), _store(spark, store_root, "nightly")
    return R.nightly_build(raw, store, as_of, now)


def backfill_fact_range(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                        start: dt.date = dt.date(2024, 2, 1), end: dt.date = dt.date(2024, 2, 29),
                        now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Rebuild the stored facts of a date range after late raw data arrived."""
    raw, store = RawTables.load(spark, tables_dir), _store(spark, store_root, "backfill")
    return R.backfill(raw, store, start, end, now)


def replay_daily_refreshes(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                           first: dt.date = dt.date(2024, 3, 18), last: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Replay the nightly runs day by day, each seeing only rows fetched before its 02:00 start."""
    return R.replay(RawTables.load(spark, tables_dir), _store(spark, store_root, "replay"), first, last)


def compare_refresh_modes(spark: SparkSession, tables_dir: str, store_root: str | None = None, first: dt.date = dt.date(2024, 2, 4),
                          last: dt.date = dt.date(2024, 2, 10), hour: int = 2) -> DataFrame:
    """The holdings and account facts that a week of nightly refreshes leaves behind in each mode, side by side.

    Every store starts with a full build on ``first``.  Then each day's run sees the raw rows
    before its ``hour``.  A full refresh keeps nothing of earlier ones, so only the last is run.
    """
    raw, root, out = RawTables.load(spark, tables_dir), store_root or new_run_dir(spark, "refresh-modes"), None
    for mode in ("full", "exact", "literal"):
        store, day = TableStore(spark, f"{root}/{mode}"), last if mode == "full" else first
        while day <= last:
            now = dt.datetime.combine(day, dt.time(hour))
            seen = raw.where(lambda ts, n=now: ts < R.ts_lit(n))
            if R.is_built(store):
                R.incremental_refresh(seen, store, day, now, mode=mode)
            else:
                R.full_refresh(seen, store, now)
            day += dt.timedelta(days=1)
        for name, value, change in (("fact_daily_tickers_quantity", "quantity", "quantity_change"),
                                    ("fact_daily_account_value", "wallet_value", "price_change")):
            fact = store.read(name, MODEL_SCHEMAS[name])
            symbol = F.col("symbol_id") if "symbol_id" in fact.columns else F.lit(None).cast("string")
            rows = fact.select(F.lit(mode).alias("mode"), F.lit(name).alias("table_name"), "id", symbol.alias("symbol_id"), "date_id",
                               F.col(value).alias("value"), F.col(change).alias("change"), "percentage_change")
            out = rows if out is None else out.unionByName(rows)
    return out


def load_name_seed(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Replace the stored name seed with the hand-kept list, every row exactly as given."""
    store = _store(spark, store_root, "name-seed")
    R.load_seed(scan_table(spark, tables_dir, "name_mapping"), store)
    return store.read("name_mapping").select("full_name", "abbreviation")


def merge_upsert_fact_rows(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                           since: dt.date = dt.date(2024, 2, 27), now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Upsert the price facts of the rows from ``since`` on into the stored price fact by id.

    Stored rows with a matching id are replaced, new ids are added, nothing is
    deleted; only the touched date partitions are rewritten.  Fails before
    writing if the updates repeat an id.
    """
    raw, store = RawTables.load(spark, tables_dir), _store(spark, store_root, "merge-upsert")
    if not store.exists("dim_tickers"):
        store.replace(M.dim_tickers(raw.price_scan, raw.names, now), "dim_tickers")
    tickers = store.read("dim_tickers", MODEL_SCHEMAS["dim_tickers"])
    updates = M.fact_ticker_prices(raw.since(since).stats_scan, tickers, now)
    store.merge_upsert(updates, "fact_ticker_prices", "id", R.FACT_PARTITION)
    return store.read("fact_ticker_prices", MODEL_SCHEMAS["fact_ticker_prices"])


def sync_model_columns(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       as_of: dt.date = dt.date(2024, 3, 30), now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Migrate stored facts written by an older model version, then refresh them.

    The migration adds new columns as NULL, drops removed ones and casts
    changed types, rewriting a table once when anything differs; the exact
    refresh then rebuilds the lookback dates with the current model.
    """
    raw, store = RawTables.load(spark, tables_dir), _store(spark, store_root, "sync-columns")
    for name in ["fact_ticker_prices", "fact_daily_tickers_quantity", "fact_daily_account_value"]:
        store.sync_columns(name, MODEL_SCHEMAS[name], None if name == "fact_daily_account_value" else R.FACT_PARTITION)
    R.incremental_refresh(raw, store, as_of, now, mode="exact")
    return store.read("fact_daily_tickers_quantity", MODEL_SCHEMAS["fact_daily_tickers_quantity"])


def orphan_fact_keys(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                     ) -> DataFrame:
    """Count stored fact rows whose ticker key no longer exists in the stored ticker dimension.

    This happens when the dimension is rebuilt on its own after earlier history
    or a renamed asset changed a key.
    """
    store = _store(spark, store_root, "orphans")
    ids = store.read("dim_tickers").select(F.col("id").alias("symbol_id"))
    out = None
    for name in ["fact_ticker_prices", "fact_daily_tickers_quantity"]:
        orphans = store.read(name).select("symbol_id").join(ids, "symbol_id", "left_anti")
        row = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                          F.countDistinct("symbol_id").alias("orphan_keys")).select(
            F.lit(name).alias("table_name"), "orphan_rows", "orphan_keys")
        out = row if out is None else out.unionByName(row)
    return out


def reconcile_literal_vs_exact(spark: SparkSession, tables_dir: str, exact_root: str, literal_root: str,
                               as_of: dt.date = dt.date(2024, 3, 30), now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Run the literal and the exact refresh from the same stored state and list the fact rows
    where they disagree.

    issue is 'stale_row' (kept by the literal run, absent from the exact one),
    'missing_row' (the reverse) or 'changed_value' (same key, other figures).
    ``exact_root`` and ``literal_root`` hold two copies of the same stored mart.
    """
    raw = RawTables.load(spark, tables_dir)
    stores = {}
    for mode, root in (("exact", exact_root), ("literal", literal_root)):
        store = TableStore(spark, root)
        R.incremental_refresh(raw, store, as_of, now, mode=mode)
        stores[mode] = store
    keys = {"fact_daily_tickers_quantity": ["symbol_id", "date_id"], "fact_daily_account_value": ["date_id"]}
    values = {"fact_daily_tickers_quantity": ["quantity", "quantity_change", "percentage_change"],
              "fact_daily_account_value": ["wallet_value", "price_change", "percentage_change"]}
    out = None
    for name, key in keys.items():
        cols = ["id"] + key + values[name]
        lit_rows = stores["literal"].read(name).select(*cols)
        ex_rows = stores["exact"].read(name).select(*cols)
        stale = lit_rows.join(ex_rows.select("id"), "id", "left_anti").withColumn("issue", F.lit("stale_row"))
        missing = ex_rows.join(lit_rows.select("id"), "id", "left_anti").withColumn("issue", F.lit("missing_row"))
        both = lit_rows.alias("l").join(ex_rows.alias("e"), "id")
        differs = None
        for v in values[name]:
            d = ~F.col(f"l.{v}").eqNullSafe(F.col(f"e.{v}"))
            differs = d if differs is None else differs | d
        changed = both.filter(differs).select("id", *[F.col(f"l.{c}").alias(c) for c in cols[1:]]) \
            .withColumn("issue", F.lit("changed_value"))
        part = stale.unionByName(missing).unionByName(changed).select(
            F.lit(name).alias("table_name"), "id",
            (F.col("symbol_id") if "symbol_id" in key else F.lit(None).cast("string")).alias("symbol_id"),
            "date_id", "issue")
        out = part if out is None else out.unionByName(part)
    return out


def dedupe_raw_tables(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite each raw table with one row per id (copies of a retried insert collapse) and report
    the row counts before and after.  No row is dropped for its date or arrival order.

    The rewritten tables go to ``store_root`` (by default a new folder under the shared folder);
    the input tables are read, never modified.
    """
    store = _store(spark, store_root, "dedupe")
    out = None
    for name in ["ticker_prices", "ticker_price_change", "account_snapshot"]:
        df = scan_table(spark, tables_dir, name)
        store.replace(df.dropDuplicates(["id"]), name)
        stored = store.read(name, df.schema).count()
        row = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"), F.lit(stored).cast("long").alias("rows_after"))
        out = row if out is None else out.unionByName(row)
    return out
