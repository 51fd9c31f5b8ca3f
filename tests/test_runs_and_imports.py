"""Runs from landed responses to the portfolio value, and imports of exported rows.  Rows in the texts are made up."""

import datetime as dt

from pyspark.sql import functions as F

from marketmart.plans import refresh as R
from marketmart.plans.imports import BAD_LINES, checked_lines, import_history
from marketmart.plans.portfolio_run import load_and_refresh
from marketmart.sources.raw import scan_file, scan_table
from marketmart.sources.store import TableStore
from tests.conftest import assert_same_rows


def test_runs_in_any_order_equal_a_full_build(spark, sf0001, scratch):
    scan_table(spark, sf0001, "landed_responses").coalesce(1).write.json(f"{scratch}/landing.jsonl")
    scan_table(spark, sf0001, "name_mapping").coalesce(1).write.csv(f"{scratch}/names.csv", header=True, ignoreTrailingWhiteSpace=False)
    names, responses = scan_file(spark, f"{scratch}/names.csv", "name_mapping"), scan_file(spark, f"{scratch}/landing.jsonl", "landed_responses")
    assert_same_rows(names, scan_table(spark, sf0001, "name_mapping"))
    # Most responses come in the first run, then two days of early March and the rest.
    late = F.to_date("fetched_at").isin(dt.date(2024, 3, 4), dt.date(2024, 3, 5))
    load_and_refresh(spark, responses.filter(~late), names, f"{scratch}/store", dt.date(2024, 3, 31))
    got = load_and_refresh(spark, responses, names, f"{scratch}/store", dt.date(2024, 4, 1))
    raw = R.RawTables.from_store(spark, TableStore(spark, f"{scratch}/store/raw"), names)
    assert_same_rows(got, R.full_refresh(raw, TableStore(spark, f"{scratch}/full")))


LINES = ['{"id":"a","symbol":"XUSDQ","price":"1.5","timestamp":"2024-01-01 00:00:00.000001"}',
         '{"id":"a","symbol":"XUSDQ","price":1.5,"timestamp":"2024-01-01 00:00:00.000001"}',
         '{"id":"b","timestamp":"2024-01-02 10:00:00.000000"}',
         '{"id":null,"price":"NaN","when":1,"timestamp":"soon"}', '{"symbol":"X","timestamp":"2024-01-02 10:00:00"}',
         '{"id":"c","price":"n/a","timestamp":"2024-01-02 10:00:00"}', '["id"]', "oops"]
STATS = ['{"id":"s","count":"12","openTime":1.5,"timestamp":"2024-01-01 00:00:00"}', '{"id":"t","count":"12.0","volume":1e3,"timestamp":"2024-01-01 00:00:00"}']


def test_an_imported_number_is_converted_once(spark, scratch):
    """Its value serves both the check and the row."""
    spark.createDataFrame([(LINES[0],)], "value string").write.text(f"{scratch}/prices.jsonl")
    plan = checked_lines(spark, f"{scratch}/prices.jsonl", "ticker_prices")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("RLIKE") == plan.count("from_json(") == 1


def test_staged_lines_are_read_twice(spark, scratch, monkeypatch):
    """Once for the bad lines and once for the good ones, however many reports use them."""
    spark.createDataFrame([(x,) for x in LINES], "value string").coalesce(1).write.text(f"{scratch}/prices.jsonl")
    read, staged = spark.sparkContext.accumulator(0), TableStore.staged

    def counted(store, df, name):
        folder, lines = staged(store, df, name)
        seen = F.udf(lambda errors: read.add(1) or errors, "array<string>").asNondeterministic()
        return folder, lines.withColumn("errors", seen("errors"))

    monkeypatch.setattr(TableStore, "staged", counted)
    import_history(spark, {"ticker_prices": f"{scratch}/prices.jsonl"}, f"{scratch}/raw", f"{scratch}/bad")
    assert read.value == 2 * len(LINES)


def test_import_checks_every_line(spark, scratch):
    for table, lines in (("ticker_prices", LINES), ("ticker_price_change", STATS)):
        spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/{table}.jsonl")
    exports = {t: f"{scratch}/{t}.jsonl" for t in ("ticker_prices", "ticker_price_change")}
    for r in checked_lines(spark, exports["ticker_prices"], "ticker_prices").collect():  # either the text or the row, never both
        assert (r["line"] is None) == (r["row"] is not None) == (r["errors"] == [])

    def imported():
        return {(r["table_name"], r["outcome"]): r["lines"] for r in import_history(spark, exports, f"{scratch}/raw", f"{scratch}/bad").collect()}

    errors = {("ticker_prices", "missing id"): 2, ("ticker_prices", "bad value price"): 2, ("ticker_prices", "bad value timestamp"): 1,
              ("ticker_prices", "unknown field when"): 1, ("ticker_prices", "not an object"): 2, ("ticker_price_change", "bad value openTime"): 1}
    assert imported() == errors | {("ticker_prices", "loaded"): 2, ("ticker_prices", "repeated"): 1, ("ticker_price_change", "loaded"): 1}
    assert imported() == errors | {("ticker_prices", "repeated"): 3, ("ticker_price_change", "repeated"): 1}
    store = TableStore(spark, f"{scratch}/raw")
    assert {(r["id"], r["price"]) for r in store.read("ticker_prices").collect()} == {("a", 1.5), ("b", None)}
    assert [(r["count"], r["volume"]) for r in store.read("ticker_price_change").collect()] == [(12, 1000.0)]
    assert TableStore(spark, f"{scratch}/bad").read(BAD_LINES).count() == 6
