"""Data-quality reports over the raw tables, the landed responses and the name seed."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketmart.functions.columns import CALENDAR_END, CALENDAR_START, in_calendar, ts_lit, utc_date
from marketmart.session import use_utc
from marketmart.sources.raw import raw_rows, scan_columns, scan_table, table_path

RAW = ["ticker_prices", "ticker_price_change", "account_snapshot"]
ALL_INPUTS = RAW + ["landed_responses", "name_mapping"]
ROUTES = ["every_30_min", "2_times_a_day"]


def data_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per calendar day in each raw table, every day from the first to the last present."""
    counts = None
    for name, col in zip(RAW, ["price_rows", "stats_rows", "balance_rows"]):
        c = (scan_columns(spark, tables_dir, name, ["id", "timestamp"])
             .dropDuplicates(["id"]).withColumn("date", utc_date("timestamp")).filter(in_calendar("date"))
             .groupBy("date").agg(F.count(F.lit(1)).alias(col)))
        counts = c if counts is None else counts.join(c, "date", "full_outer")
    span = counts.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    out = spine.join(counts, "date", "left")
    return out.select("date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ["price_rows", "stats_rows", "balance_rows"]])


def response_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poller responses per UTC day, endpoint and HTTP status, with bad schedule tags and empty bodies."""
    return status_counts(raw_rows(spark, tables_dir, "landed_responses"))


def status_counts(responses: DataFrame) -> DataFrame:
    """Count distinct responses by (day, endpoint, status); shared by the batch and the streaming report."""
    bad_tag = F.col("schedule").isNull() | ~F.col("schedule").isin(*ROUTES)
    return (responses.groupBy(utc_date("fetched_at").alias("date"), "endpoint", "status")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count(F.when(bad_tag, 1)).alias("bad_schedule"),
                 F.count(F.when(F.col("body").isNull(), 1)).alias("null_body")))


def _bit_exact(df: DataFrame) -> list:
    """Columns for a bit-exact comparison of rows: -0.0 is told apart from 0.0."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cols.append(c)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(((c == 0) & c.cast("string").startswith("-")).alias(f"_{f.name}_neg0"))
    return cols


def repeated_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: rows, distinct ids, ids on several rows, and ids whose rows disagree somewhere.

    One aggregation per id: the rows of an id agree exactly when the least and
    the greatest of them (as whole-row structs, NULL equal to NULL, -0.0 told
    apart from 0.0) are equal.  Minimum and maximum combine map-side, so the
    one shuffle carries at most two rows per id and map task.
    """
    out = None
    for name in RAW + ["landed_responses"]:
        key = "response_id" if name == "landed_responses" else "id"
        df = scan_table(spark, tables_dir, name)
        row = F.struct(*_bit_exact(df))
        per_id = df.groupBy(F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias("_rows"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        summary = per_id.agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count(F.col("_k")).alias("distinct_ids"),
            F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_ids"),
            F.count(F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), 1)).alias("conflicting_ids"))
        summary = summary.select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
                                 "distinct_ids", "repeated_ids", "conflicting_ids")
        out = summary if out is None else out.unionByName(summary)
    return out


def null_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of every input table, one scan per table; NaN and '' are not NULL."""
    use_utc(spark)
    out = None
    for name in ALL_INPUTS:
        df = spark.read.parquet(table_path(tables_dir, name))
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        counts = df.agg(*aggs)
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                 for i, c in enumerate(df.columns)]
        row = counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                            F.explode(F.array(*pairs)).alias("p"))
        row = row.select("table_name", "p.column_name", "rows", "p.null_rows")
        out = row if out is None else out.unionByName(row)
    return out


def out_of_calendar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows dated before the first or after the last calendar day; every fact build drops them."""
    out = None
    outside = (F.col("timestamp") < ts_lit(CALENDAR_START)) | \
        (F.col("timestamp") >= ts_lit(CALENDAR_END + dt.timedelta(days=1)))
    for name in RAW:
        rows = (scan_columns(spark, tables_dir, name, ["id", "timestamp"])
                .filter(outside).dropDuplicates(["id"])
                .select(F.lit(name).alias("table_name"), "id", "timestamp"))
        out = rows if out is None else out.unionByName(rows)
    return out


# Consistency rules of a 24-hour statistics row, in report order, as (name, broken-when).
def _stats_rules():
    c = F.col

    def present(*names: str) -> Column:
        return reduce(and_, [c(n).isNotNull() for n in names])

    return [
        ("high_below_low", c("highPrice") < c("lowPrice")),
        # Comparisons joined by OR hold with one side NULL, so such rules ask for all their inputs.
        ("last_outside_range", present("lastPrice", "lowPrice", "highPrice")
         & ((c("lastPrice") < c("lowPrice")) | (c("lastPrice") > c("highPrice")))),
        ("open_outside_range", present("openPrice", "lowPrice", "highPrice")
         & ((c("openPrice") < c("lowPrice")) | (c("openPrice") > c("highPrice")))),
        ("bid_above_ask", c("bidPrice") > c("askPrice")),
        ("negative_volume", present("volume", "quoteVolume") & ((c("volume") < 0) | (c("quoteVolume") < 0))),
        ("bad_window", (c("closeTime") - c("openTime")) != 86_400_000),
        ("bad_count", ((c("count") > 0) & (c("count") != c("lastId") - c("firstId") + 1))
         | ((c("count") == 0) & (c("firstId") != -1))),
    ]


def stats_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics rows whose figures contradict each other, with the broken rules in order.

    A rule whose inputs are NULL evaluates to NULL and is skipped.
    """
    s = raw_rows(spark, tables_dir, "ticker_price_change")
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in _stats_rules()]))
    return (s.select("id", "symbol", "timestamp", broken.alias("violations"))
            .filter(F.size("violations") > 0))


def price_spike_rows(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    """Price polls more than ``factor`` times above or below their symbol's lower median of the day.

    The median is exact (``percentile_disc``) per (symbol, day), merged from
    counts of equal prices after copies have been dropped by id.
    """
    p = (scan_table(spark, tables_dir, "ticker_prices")
         .filter(F.col("symbol").isNotNull() & F.col("price").isNotNull())
         .withColumn("date", utc_date("timestamp")))
    p = p.dropDuplicates(["symbol", "date", "id"])
    med = p.groupBy("symbol", "date").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("day_median"))
    j = p.join(med, ["symbol", "date"]).filter(
        (F.col("day_median") > 0)
        & ((F.col("price") > factor * F.col("day_median")) | (F.col("price") < F.col("day_median") / factor)))
    return j.select("id", "symbol", "timestamp", "price", "day_median",
                    (F.col("price") / F.col("day_median")).alias("ratio"))


def name_seed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed rows that will mis-join or fan out in the ticker dimension, with their issues in order."""
    seed = scan_table(spark, tables_dir, "name_mapping")
    abbr, name = F.col("abbreviation"), F.col("full_name")
    dup = F.count(F.lit(1)).over(Window.partitionBy("abbreviation")) > 1
    cleaned = F.upper(F.regexp_replace(abbr, r"^\s+|\s+$", ""))
    issues = F.array_compact(F.array(
        F.when(dup, F.lit("duplicate_code")),
        F.when(abbr != cleaned, F.lit("case_or_space")),
        F.when(abbr.rlike(r"[^\x00-\x7F]"), F.lit("non_ascii_code")),
        F.when(name.isNull(), F.lit("null_name")),
        F.when(name.rlike(r"^\s|\s$"), F.lit("untrimmed_name")),
    ))
    return seed.select("full_name", "abbreviation", issues.alias("issues")).filter(F.size("issues") > 0)

