"""One run from landed responses to the portfolio value: load what is new, then refresh the models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions.columns import utc_date
from marketmart.plans import refresh as R
from marketmart.plans.ingest import ingest
from marketmart.sources.raw import distinct_rows
from marketmart.sources.store import TableStore

#: Days with rows that the models do not hold yet; noted before the rows are stored, cleared after the refresh.
PENDING = "pending_days"
_PENDING_SCHEMA = "day date"


def load_and_refresh(spark: SparkSession, responses: DataFrame, names: DataFrame, store_root: str, as_of: dt.date,
                     now: dt.datetime = R.DEFAULT_NOW, symbols: list[str] | None = None, days: int = R.LOOKBACK_DAYS) -> DataFrame:
    """Load landed responses into the raw tables of a store, refresh its models, and return the daily portfolio value.

    ``responses`` may hold old ones again; only new rows are added.  ``symbols`` limits
    prices and statistics, never balances.  The refresh starts at the earliest day with
    new rows or ``days`` before ``as_of``, so the models equal a full build however the
    responses are split over runs, also after a run that broke off in between.
    """
    raw_store, mart = TableStore(spark, f"{store_root}/raw"), TableStore(spark, f"{store_root}/mart")
    R.load_seed(names, mart)
    responses = distinct_rows(responses, "response_id")

    def note_days(report: DataFrame) -> None:
        loaded = report.filter("rows_loaded > 0").select("response_id")
        first = responses.select("response_id", utc_date("fetched_at").alias("day")).join(loaded, "response_id").agg(F.min("day").alias("day"))
        mart.append(first.filter("day IS NOT NULL"), PENDING)

    ingest(spark, responses, raw_store, symbols=symbols, before_commit=note_days, keep_staged=False)
    first_new = spark.read.schema(_PENDING_SCHEMA).parquet(mart.path(PENDING)).agg(F.min("day")).first()[0]
    raw = R.RawTables.from_store(spark, raw_store, mart.read("name_mapping"))
    value = R.incremental_refresh(raw, mart, as_of, now, days=days, first_new=first_new)
    mart.replace(spark.createDataFrame([], _PENDING_SCHEMA), PENDING)
    return value
