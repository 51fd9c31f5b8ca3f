"""Landed poller responses: routing, decoding and validation.

A landed response is one HTTP response of the exchange poller (schedule tag,
endpoint, status, fetch time and raw JSON body).  Every response row is
checked on its own: the body is parsed once, every element is validated with
higher-order functions over the parsed array, and the outcome is a column of
the same row.  No shuffle is needed beyond making response ids distinct.

Numbers may arrive quoted or bare, so element fields are parsed as text and
converted afterwards; a value that does not convert, or is not finite, makes
the element invalid, and one invalid element rejects its whole response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.sources.schemas import STATS_DECIMAL_FIELDS, STATS_INTEGER_FIELDS

PRICE_ENDPOINT = "/api/v3/ticker/price"
STATS_ENDPOINT = "/api/v3/ticker/24hr"
BALANCE_ENDPOINT = "/sapi/v1/accountSnapshot"

# Endpoint -> (schedule tag that must accompany it, raw table it feeds).
ROUTES = {
    PRICE_ENDPOINT: ("every_30_min", "ticker_prices"),
    STATS_ENDPOINT: ("2_times_a_day", "ticker_price_change"),
    BALANCE_ENDPOINT: ("2_times_a_day", "account_snapshot"),
}

# Element fields of each raw table with their kind: text, decimal or integer.
ELEMENT_FIELDS = {
    "ticker_prices": [("symbol", "text"), ("price", "decimal")],
    "ticker_price_change": [("symbol", "text")] + [(f, "decimal") for f in STATS_DECIMAL_FIELDS]
    + [(f, "integer") for f in STATS_INTEGER_FIELDS],
    "account_snapshot": [("asset", "text"), ("free", "decimal"), ("locked", "decimal")],
}

OUTCOMES = ["bad_status", "bad_schedule", "bad_rows", "loaded"]


def target_table(endpoint: Column) -> Column:
    """The raw table an endpoint feeds, NULL for an unknown endpoint."""
    out = None
    for ep, (_, table) in ROUTES.items():
        out = F.when(endpoint == ep, F.lit(table)) if out is None else out.when(endpoint == ep, F.lit(table))
    return out


def routable(schedule: Column, endpoint: Column) -> Column:
    """True when the schedule tag is exactly the one that goes with the endpoint (case and spaces count)."""
    cond = None
    for ep, (tag, _) in ROUTES.items():
        c = (endpoint == ep) & (schedule == tag)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def _value_schema(table: str) -> str:
    return "struct<" + ", ".join(f"`{n}`: string" for n, _ in ELEMENT_FIELDS[table]) + ">"


#: A number as JSON writes it.
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _one_json_value(body: Column) -> Column:
    """True when the text is a single JSON value with nothing after it; NULL when it is no JSON."""
    return F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1


def _as_double(text: Column) -> Column:
    return text.try_cast("double")


def _finite(d: Column) -> Column:
    return ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def _bad(text: Column, kind: str) -> Column:
    """True when a non-NULL field value does not convert to its kind."""
    if kind == "text":
        return F.lit(False)
    d = _as_double(text)
    ok = text.rlike(_NUMBER) & d.isNotNull() & _finite(d)
    if kind == "integer":
        dec = text.try_cast("decimal(38,10)")
        ok = ok & dec.isNotNull() & (dec == F.floor(dec)) & dec.try_cast("long").isNotNull()
    return text.isNotNull() & ~ok


def _element_errors(table: str, parsed: Column) -> Column:
    """Errors of one parsed element, in the order its fields were sent.

    ``parsed`` is a struct of the element's key list and its values as text.
    An element that is not a JSON object has no key list and one error.
    """
    known = [n for n, _ in ELEMENT_FIELDS[table]]

    def per_key(k: Column) -> Column:
        bad_value = None
        for name, kind in ELEMENT_FIELDS[table]:
            if kind == "text":
                continue
            b = (k == name) & _bad(parsed["v"][name], kind)
            bad_value = b if bad_value is None else bad_value | b
        return (F.when(~k.isin(*known), F.concat(F.lit("unknown field "), k))
                .when(bad_value, F.concat(F.lit("bad value "), k)))

    errs = F.array_compact(F.transform(parsed["keys"], per_key))
    return F.when(parsed["keys"].isNull(), F.array(F.lit("not an object"))).otherwise(errs)


def _elements(table: str, body: Column) -> tuple[Column, Column]:
    """(array of element texts or NULL, whether the body parsed) for a response body."""
    if table == "account_snapshot":
        snap = F.from_json(body, "struct<snapshotVos: array<struct<data: struct<balances: array<string>>>>>")
        vos = snap["snapshotVos"]
        balances = F.try_element_at(vos, F.lit(-1))["data"]["balances"]
        parsed = vos.isNotNull() & ((F.size(vos) == 0) | balances.isNotNull())
        return F.coalesce(balances, F.array().cast("array<string>")), F.coalesce(parsed & _one_json_value(body), F.lit(False))
    arr = F.from_json(body, "array<string>")
    return arr, F.coalesce(arr.isNotNull() & _one_json_value(body), F.lit(False))


def check_responses(responses: DataFrame, table: str) -> DataFrame:
    """Responses of one endpoint with their elements parsed and checked.

    Adds ``parsed_ok``, ``elements`` (array of structs: keys, text values),
    ``errors`` (array of error lists, one per element), ``bad_index``
    (0-based, first invalid element) and ``outcome``.
    """
    elems, parsed_ok = _elements(table, F.col("body"))
    vschema = _value_schema(table)
    parsed = F.transform(elems, lambda e: F.struct(F.json_object_keys(e).alias("keys"),
                                                   F.from_json(e, vschema).alias("v")))
    df = responses.withColumn("parsed_ok", parsed_ok).withColumn("elements", parsed)
    df = df.withColumn("errors", F.transform("elements", lambda p: _element_errors(table, p)))
    first = F.array_position(F.transform("errors", lambda x: F.size(x) > 0), True)
    df = df.withColumn("bad_index", F.when(first > 0, (first - 1).cast("int")))
    outcome = (F.when(F.col("status") != 200, F.lit("bad_status"))
               .when(~routable(F.col("schedule"), F.col("endpoint")), F.lit("bad_schedule"))
               .when(~F.col("parsed_ok") | F.col("bad_index").isNotNull(), F.lit("bad_rows"))
               .otherwise(F.lit("loaded")))
    return df.withColumn("outcome", outcome)


def error_message() -> Column:
    """A message naming the status, the tag, or the first bad element (NULL when loaded)."""
    first = F.element_at(F.col("errors"), F.col("bad_index") + 1)
    return (F.when(F.col("outcome") == "bad_status", F.concat(F.lit("status "), F.col("status").cast("string")))
            .when(F.col("outcome") == "bad_schedule",
                  F.concat(F.lit("schedule "), F.coalesce(F.concat(F.lit("'"), F.col("schedule"), F.lit("'")),
                                                           F.lit("NULL")),
                           F.lit(" does not route "), F.col("endpoint")))
            .when((F.col("outcome") == "bad_rows") & ~F.col("parsed_ok"), F.lit("body does not parse"))
            .when(F.col("outcome") == "bad_rows",
                  F.concat(F.lit("element "), F.col("bad_index").cast("string"), F.lit(": "),
                           F.array_join(first, ", "))))


def element_rows(checked: DataFrame, table: str) -> DataFrame:
    """Rows of a raw table from the accepted responses, one per element, with a replay-stable id.

    The id is the MD5 of the response id and the element position, so
    ingesting the same response again gives the same ids.
    """
    ok = checked.filter(F.col("outcome") == "loaded")
    return _typed_rows(ok.select("response_id", "fetched_at", F.posexplode("elements").alias("pos", "e")), table)


def salvaged_rows(checked: DataFrame, table: str) -> DataFrame:
    """The rows that ``element_rows`` would make of the valid elements of any response that parses, rejected or not."""
    both = F.posexplode(F.arrays_zip("elements", "errors")).alias("pos", "both")
    ex = checked.filter("parsed_ok").select("response_id", "fetched_at", both).filter(F.size("both.errors") == 0)
    return _typed_rows(ex.select("response_id", "fetched_at", "pos", F.col("both.elements").alias("e")), table)


def _typed_rows(ex: DataFrame, table: str) -> DataFrame:
    """Elements (``e``) at their places (``pos``) as rows of a raw table."""
    cols = [F.md5(F.concat_ws(":", F.col("response_id"), F.col("pos").cast("string"))).alias("id")]
    for name, kind in ELEMENT_FIELDS[table]:
        v = F.col("e.v")[name]
        if kind == "text":
            cols.append(v.alias(name))
        elif kind == "decimal":
            cols.append(_as_double(v).alias(name))
        else:
            cols.append(v.try_cast("decimal(38,10)").try_cast("long").alias(name))
    cols.append(F.col("fetched_at").alias("timestamp"))
    return ex.select("response_id", *cols)


def invalid_elements(checked: DataFrame) -> DataFrame:
    """One row per invalid element of a routable status-200 response; a body that does not parse gives
    one row with element_index NULL and errors ['bad body']."""
    base = checked.filter((F.col("status") == 200) & routable(F.col("schedule"), F.col("endpoint")))
    unparsed = base.filter(~F.col("parsed_ok")).select(
        "response_id", F.lit(None).cast("int").alias("element_index"), F.array(F.lit("bad body")).alias("errors"))
    parsed = (base.filter(F.col("parsed_ok"))
              .select("response_id", F.posexplode("errors").alias("element_index", "errors"))
              .filter(F.size("errors") > 0)
              .select("response_id", F.col("element_index").cast("int"), "errors"))
    return unparsed.unionByName(parsed)


def route_responses(responses: DataFrame) -> DataFrame:
    """Tag each response with the raw table it feeds and whether its schedule tag goes with its endpoint."""
    return (responses.withColumn("target_table", target_table(F.col("endpoint")))
            .withColumn("routable", routable(F.col("schedule"), F.col("endpoint"))))


def check_status(responses: DataFrame, on_error: str = "fail") -> DataFrame:
    """Keep status-200 responses.  ``on_error='fail'`` stops the job at the first other status,
    naming it; ``'drop'`` leaves such responses out."""
    ok = F.col("status") == 200
    if on_error == "drop":
        return responses.filter(ok)
    if on_error != "fail":
        raise ValueError(f"unknown on_error {on_error!r}")
    message = F.concat(F.lit("response "), F.col("response_id"), F.lit(" has status "), F.col("status").cast("string"))
    return responses.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def filter_symbols(df: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Keep the listed trading pairs; None or an empty list keeps every row."""
    return df.filter(F.col("symbol").isin(*symbols)) if symbols else df


def _decode(responses: DataFrame, table: str) -> DataFrame:
    return element_rows(check_responses(responses, table), table)


def decode_prices(responses: DataFrame) -> DataFrame:
    """Price rows (with ``response_id``) from accepted price-poll responses."""
    return _decode(responses.filter(F.col("endpoint") == PRICE_ENDPOINT), "ticker_prices")


def decode_stats_24h(responses: DataFrame) -> DataFrame:
    """24-hour statistics rows from accepted statistics responses, in the fixed raw schema."""
    return _decode(responses.filter(F.col("endpoint") == STATS_ENDPOINT), "ticker_price_change")


def decode_balances(responses: DataFrame) -> DataFrame:
    """Balance rows from the last snapshot of each accepted account response."""
    return _decode(responses.filter(F.col("endpoint") == BALANCE_ENDPOINT), "account_snapshot")
