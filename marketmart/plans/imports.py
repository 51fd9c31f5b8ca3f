"""Moving exported raw history into the store, row by row checked against the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketmart.plans.ingest import commit_rows, new_rows
from marketmart.session import use_utc
from marketmart.sources.checks import row_errors, text_fields, typed_row
from marketmart.sources.schemas import RAW_SCHEMAS
from marketmart.sources.store import TableStore

REQUIRED = ["id", "timestamp"]
BAD_LINES = "bad_lines"


def checked_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Each line of JSON-lines files with its ``errors``, and its ``row``, typed as the raw table is, or the ``line`` itself if it has any."""
    schema = RAW_SCHEMAS[table]
    lines = spark.read.text(path).select(F.col("value").alias("line")).select(
        "line", F.json_object_keys("line").alias("keys"), F.from_json("line", text_fields(schema)).alias("values"))
    values, row, good = F.col("values"), F.col("row"), F.size("errors") == 0
    rows = lines.withColumn("row", typed_row(values, schema))
    return rows.withColumn("errors", row_errors(F.col("keys"), values, row, schema, REQUIRED)).select(
        F.when(~good, F.col("line")).alias("line"), "errors", F.when(good, row).alias("row"))


def import_history(spark: SparkSession, exports: dict[str, str], store_root: str, quarantine_root: str) -> DataFrame:
    """Load exported rows into the raw tables and report how many lines had which outcome.

    ``exports`` names the JSON-lines files of each raw table.  A line without errors is
    loaded, once for each id; further lines with that id, also in a later import, are
    'repeated'.  A line with errors counts under each of them and goes to the quarantine,
    and does not keep others from loading.
    """
    use_utc(spark)
    store, quarantine, found = TableStore(spark, store_root), TableStore(spark, quarantine_root), []
    for table, path in exports.items():
        read, written = Observation(), Observation()
        checked = checked_lines(spark, path, table).observe(read, F.count_if(F.size("errors") == 0).alias("good"))
        folder, lines = store.staged(checked, f"import-{table}")
        # Kept, as both the quarantine and the report use them.
        bad = lines.filter(F.size("errors") > 0).select("line", "errors").persist()
        quarantine.insert_new(bad.select(F.sha2(F.concat_ws(":", F.lit(table), "line"), 256).alias("line_id"),
                                         F.lit(table).alias("table_name"), "line", "errors").dropDuplicates(["line_id"]), BAD_LINES, "line_id")
        errors = bad.select(F.explode("errors").alias("outcome")).groupBy("outcome").agg(F.count("outcome").alias("lines")).collect()
        bad.unpersist()
        good = lines.filter(F.size("errors") == 0).select("row.*")
        # The checked lines are staged already, so the new rows go straight to their table.
        commit_rows(store, table, new_rows(store, table, good.dropDuplicates(["id"])), written)
        loaded = written.get.get("rows") or 0
        counts = [("loaded", loaded), ("repeated", (read.get.get("good") or 0) - loaded)]
        found += [(table, outcome, n) for outcome, n in [*counts, *errors] if n]
        store.remove_own(folder)
    return spark.createDataFrame(found, "table_name string, outcome string, lines long")
