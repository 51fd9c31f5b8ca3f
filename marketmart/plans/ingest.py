"""Ingestion of landed poller responses into the raw tables.

Responses are made distinct by response id, routed by endpoint, checked
(status, schedule tag, every element), and the elements of accepted
responses are appended to their raw table, which is partitioned by the UTC
date of ingestion.  Row ids derive from the response id and element
position, and an append skips ids already stored in the dates it touches,
so replaying responses (or a retried micro-batch) adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketmart.session import new_run_dir, use_utc
from marketmart.sources.raw import raw_rows
from marketmart.sources.responses import (
    ROUTES,
    check_responses,
    element_rows,
    error_message,
    filter_symbols,
    invalid_elements,
    salvaged_rows,
    target_table,
)
from marketmart.sources.schemas import RAW_SCHEMAS
from marketmart.sources.store import TableStore

RAW_PARTITION = "ingest_date"
QUARANTINE_SCHEMA = StructType([
    StructField("response_id", StringType()), StructField("reason", StringType()),
    StructField("bad_index", IntegerType()), StructField("status", IntegerType()),
    StructField("schedule", StringType()), StructField("endpoint", StringType()),
    StructField("fetched_at", TimestampType()), StructField("body", StringType()),
])
REPORT_SCHEMA = StructType([
    StructField("response_id", StringType()), StructField("target_table", StringType()),
    StructField("outcome", StringType()), StructField("rows_loaded", LongType()), StructField("error", StringType()),
])
ENDPOINT_OF = {table: ep for ep, (_, table) in ROUTES.items()}


def _distinct_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_rows(spark, tables_dir, "landed_responses")


def checked(responses: DataFrame) -> dict[str, DataFrame]:
    """Responses split by target table and checked."""
    return {table: check_responses(responses.filter(F.col("endpoint") == ep), table)
            for ep, (_, table) in ROUTES.items()}


def report(checks: dict[str, DataFrame], responses: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """One outcome row per response: target table, outcome, rows appended, error message."""
    parts = [c.select("response_id", target_table(F.col("endpoint")).alias("target_table"), "outcome",
                      error_message().alias("error")) for c in checks.values()]
    unknown = responses.filter(~F.col("endpoint").isin(*ROUTES)).select(
        "response_id", F.lit(None).cast("string").alias("target_table"),
        F.when(F.col("status") != 200, "bad_status").otherwise("bad_schedule").alias("outcome"),
        F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .otherwise(F.concat(F.lit("unknown endpoint "), F.col("endpoint"))).alias("error"))
    out = parts[0]
    for p in parts[1:] + [unknown]:
        out = out.unionByName(p)
    if loaded is None:
        return out.withColumn("rows_loaded", F.lit(0).cast("long")).select(
            "response_id", "target_table", "outcome", "rows_loaded", "error")
    counts = loaded.groupBy("response_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    return (out.join(counts, "response_id", "left")
            .select("response_id", "target_table", "outcome",
                    F.when(F.col("outcome") == "loaded", F.coalesce("rows_loaded", F.lit(0)))
                    .otherwise(F.lit(0)).cast("long").alias("rows_loaded"), "error"))


def stored_schema(table: str) -> StructType:
    """A raw table as stored: its columns plus the ingest-date partition."""
    return StructType(RAW_SCHEMAS[table].fields + [StructField(RAW_PARTITION, DateType())])


def new_rows(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """The ``rows`` whose ids a raw table does not hold yet, with their ingest date.

    Only the ingest dates the rows touch are read back for the check.
    """
    rows = rows.withColumn(RAW_PARTITION, F.to_date("timestamp"))
    if store.exists(table):
        dates = [r[0] for r in rows.select(RAW_PARTITION).distinct().collect()]
        stored = store.read(table, stored_schema(table)).filter(F.col(RAW_PARTITION).isin(dates)).select("id")
        rows = rows.join(stored, "id", "left_anti")
    return rows


def stage_new_rows(store: TableStore, table: str, rows: DataFrame) -> tuple[str, DataFrame]:
    """Write the ``rows`` (with ``response_id``) whose ids a raw table does not hold yet to a staging folder.

    The staged rows are exactly what ``commit_rows`` appends.  Returns the folder, too.
    """
    rows = new_rows(store, table, rows)
    staging = f"{store.root}/_staging/{table}-{uuid.uuid4().hex[:12]}"
    rows.write.mode("error").parquet(staging)
    return staging, store.spark.read.parquet(staging)


def commit_rows(store: TableStore, table: str, staged: DataFrame, written: Observation | None = None) -> None:
    """Append staged rows to their raw table (created if absent), partitioned by ingest date; ``written`` gets their number as ``rows``."""
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    rows = store.by_partition(staged.select(*cols, RAW_PARTITION), RAW_PARTITION)
    if written is not None:
        rows = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    store.append(rows, table, RAW_PARTITION)


def ingest(spark: SparkSession, responses: DataFrame, store: TableStore, tables: list[str] | None = None,
           symbols: list[str] | None = None, before_commit=None,
           keep_staged: bool = True) -> tuple[DataFrame | None, dict[str, DataFrame]]:
    """Load the accepted responses into the raw tables; returns (report, appended rows per table).

    ``symbols``, when non-empty, keeps only those symbols in the price and
    statistics tables.  ``before_commit(report)`` runs after the new rows and
    the report are staged and before the rows are appended (a stream records
    its report there, so a retried batch finds it).  Bodies are parsed once:
    the checked responses are persisted while the rows and the report are
    staged.  With ``keep_staged=False`` the staging folders this call made are
    removed after the append and nothing is returned.
    """
    use_utc(spark)
    responses = responses.persist(StorageLevel.MEMORY_AND_DISK)
    checks = {t: c.drop("body").persist(StorageLevel.MEMORY_AND_DISK) for t, c in checked(responses).items()}
    try:
        staged, own = {}, []
        for table in tables or list(checks):
            rows = element_rows(checks[table], table)
            if table != "account_snapshot":
                rows = filter_symbols(rows, symbols)
            path, staged[table] = stage_new_rows(store, table, rows)
            own.append(path)
        loaded = None
        for df in staged.values():
            part = df.select("response_id")
            loaded = part if loaded is None else loaded.unionByName(part)
        path = f"{store.root}/_staging/report-{uuid.uuid4().hex[:12]}"
        report(checks, responses, loaded).write.mode("error").parquet(path)
        out = spark.read.schema(REPORT_SCHEMA).parquet(path)
    finally:
        for c in checks.values():
            c.unpersist()
        responses.unpersist()
    if before_commit is not None:
        before_commit(out)
    for table, df in staged.items():
        commit_rows(store, table, df)
    if not keep_staged:
        for folder in [*own, path]:
            store.remove_own(folder)
        return None, {}
    return out, staged


def _store(spark: SparkSession, store_root: str | None) -> TableStore:
    return TableStore(spark, store_root or new_run_dir(spark, "raw"))


def _ingest_one(spark: SparkSession, tables_dir: str, table: str, store_root: str | None,
                symbols: list[str] | None) -> DataFrame:
    responses = _distinct_responses(spark, tables_dir).filter(F.col("endpoint") == ENDPOINT_OF[table])
    _, appended = ingest(spark, responses, _store(spark, store_root), [table], symbols)
    return appended[table].select(*[f.name for f in RAW_SCHEMAS[table].fields])


def ingest_price_responses(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                           symbols: list[str] | None = None) -> DataFrame:
    """Append the elements of accepted price responses to ``ticker_prices``; returns the appended rows."""
    return _ingest_one(spark, tables_dir, "ticker_prices", store_root, symbols)


def ingest_stats_responses(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                           symbols: list[str] | None = None) -> DataFrame:
    """Append the elements of accepted 24-hour statistics responses to ``ticker_price_change``."""
    return _ingest_one(spark, tables_dir, "ticker_price_change", store_root, symbols)


def ingest_balance_responses(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append the balances of the last snapshot of each accepted account response to ``account_snapshot``."""
    return _ingest_one(spark, tables_dir, "account_snapshot", store_root, None)


def ingest_landed_responses(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """A poll run: load every landed response into its raw table and report one outcome per response."""
    out, _ = ingest(spark, _distinct_responses(spark, tables_dir), _store(spark, store_root))
    return out


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be loaded, with the reason and the first bad element's index."""
    parts = []
    for c in checked(responses).values():
        parts.append(c.filter(F.col("outcome") != "loaded").select(
            "response_id", F.col("outcome").alias("reason"),
            F.when((F.col("outcome") == "bad_rows") & F.col("parsed_ok"), F.col("bad_index")).alias("bad_index"),
            "status", "schedule", "endpoint", "fetched_at", "body"))
    unknown = responses.filter(~F.col("endpoint").isin(*ROUTES)).select(
        "response_id", F.when(F.col("status") != 200, "bad_status").otherwise("bad_schedule").alias("reason"),
        F.lit(None).cast("int").alias("bad_index"), "status", "schedule", "endpoint", "fetched_at", "body")
    out = unknown
    for p in parts:
        out = out.unionByName(p)
    return out


def quarantine_rejected_responses(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Add every response that cannot be loaded, with its reason, to a quarantine table and return it.

    Responses already quarantined there are not added again, so a rerun adds nothing.
    """
    use_utc(spark)
    quarantine = TableStore(spark, quarantine_dir or new_run_dir(spark, "quarantine"))
    quarantine.insert_new(rejected_responses(_distinct_responses(spark, tables_dir)), "responses", "response_id")
    return quarantine.read("responses", QUARANTINE_SCHEMA)


def validate_response_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid element of routable status-200 responses, with all of its errors."""
    use_utc(spark)
    responses = _distinct_responses(spark, tables_dir)
    out = None
    for c in checked(responses).values():
        part = invalid_elements(c)
        out = part if out is None else out.unionByName(part)
    return out



def salvage_responses(spark: SparkSession, rejected: DataFrame, store: TableStore, quarantine: TableStore) -> DataFrame:
    """Load the valid elements of responses that were rejected for their schedule tag or for single bad elements.

    ``rejected`` has the columns of the quarantine table.  The endpoint alone names the raw
    table.  Ids are those that a whole response would have given, so a second run, or a
    corrected response that was loaded since, adds nothing.  Invalid elements are noted
    with their errors in the quarantine (``lost_elements``), never repaired.  Returns for
    each response its reason, target table, and the numbers of valid and invalid elements.
    """
    use_utc(spark)
    wanted = rejected.filter(F.col("reason").isin("bad_schedule", "bad_rows")).dropDuplicates(["response_id"])
    out = wanted.filter(~F.col("endpoint").isin(*ROUTES)).select(
        "response_id", "reason", F.lit(None).cast("string").alias("target_table"), *[F.lit(0).cast("long").alias(c) for c in ("rows_recovered", "rows_lost")])
    for table, part in checked(wanted).items():
        part = part.drop("body", "bad_index", "outcome")
        staging, new = stage_new_rows(store, table, salvaged_rows(part, table))
        commit_rows(store, table, new)
        store.remove_own(staging)
        errors = part.filter("parsed_ok").select("response_id", F.posexplode("errors").alias("element_index", "errors")).filter(F.size("errors") > 0)
        quarantine.insert_new(errors, "lost_elements", "response_id")
        valid = F.when(F.col("parsed_ok"), F.size(F.filter("errors", lambda e: F.size(e) == 0))).otherwise(0).cast("long")
        every = F.when(F.col("parsed_ok"), F.size("errors")).otherwise(0)
        out = out.unionByName(part.select("response_id", "reason", F.lit(table).alias("target_table"), valid.alias("rows_recovered"),
                                          (every - valid).cast("long").alias("rows_lost")))
    return out
