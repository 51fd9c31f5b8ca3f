"""Scalar column functions: keys, rounding, calendar parts, money arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# First and last day of the calendar dimension; facts drop rows outside it.
CALENDAR_START = dt.date(2014, 1, 1)
CALENDAR_END = dt.date(2050, 1, 1)

# Text that stands for a NULL part inside a surrogate key.
NULL_MARKER = "<null>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_asset(symbol) -> Column:
    """The base asset of a trading pair: the symbol without its last four characters.

    The quote is always taken to be four characters long, so a pair quoted in a
    three-letter asset loses one letter of its base, and a symbol of four
    characters or fewer gives ''.
    """
    s = _col(symbol)
    return s.substr(F.lit(1), F.length(s) - 4)


def round2(x) -> Column:
    """Round a double to cents, halves away from zero.

    ``round(x * 100) / 100`` is used instead of ``round(x, 2)``: it rounds the
    scaled binary value, which is how the cent values are defined.  Adding 0.0
    turns a negative zero into zero.
    """
    return F.round(_col(x) * 100.0, 0) / 100.0 + F.lit(0.0)


def mid_price(high, low) -> Column:
    """The valuation price of a 24-hour statistics row: the high/low midpoint in cents."""
    return round2((_col(high) + _col(low)) / 2.0)


def position_value(avg_price, quantity) -> Column:
    """Value of a holding: average price times quantity, unrounded."""
    return _col(avg_price) * _col(quantity)


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(ms))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp; the session time zone is UTC."""
    return F.to_date(_col(ts))


def null_default(c, value) -> Column:
    """Replace NULL with a default value."""
    return F.coalesce(_col(c), F.lit(value))


def date_key(d) -> Column:
    """The integer ``yyyymmdd`` id of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def in_calendar(d) -> Column:
    """True when a date lies inside the calendar dimension."""
    return _col(d).between(date_lit(CALENDAR_START), date_lit(CALENDAR_END))


def sunday_week(d) -> Column:
    """Week of the year, 0 to 53, weeks starting on Sunday; days before the first Sunday are week 0."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def date_parts(d) -> dict[str, Column]:
    """year, month, year_day (the day of the MONTH), fiscal_year (calendar year), fiscal_qtr (text)."""
    d = _col(d)
    return {
        "year": F.year(d).cast("long"),
        "year_day": F.dayofmonth(d).cast("long"),
        "fiscal_year": F.year(d).cast("long"),
        "fiscal_qtr": F.quarter(d).cast("string"),
        "month": F.month(d).cast("long"),
    }


def date_labels(d) -> dict[str, Column]:
    """month_name, day_name and week_day as text from '0' (Sunday) to '6'."""
    d = _col(d)
    return {
        "month_name": F.date_format(d, "MMMM"),
        "week_day": (F.dayofweek(d) - 1).cast("string"),
        "day_name": F.date_format(d, "EEEE"),
    }


def weekday_flag(d) -> Column:
    """1 from Monday to Friday, 0 on Saturday and Sunday."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), 0).otherwise(1).cast("long")


def _key_text(c: Column, kind: str) -> Column:
    if kind == "double":
        text = F.round(c * 1e8, 0).try_cast("decimal(38,0)").cast("string")
    elif kind == "timestamp":
        text = F.unix_micros(c).cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def surrogate_key(*parts: tuple) -> Column:
    """Lower-hex MD5 of the parts joined by '-'.

    Each part is ``(column, kind)`` with kind one of 'string', 'long',
    'double' or 'timestamp'.  Doubles are written as ``round(x * 1e8)`` in
    decimal, timestamps as epoch microseconds and NULL as '<null>', so the
    text does not depend on how an engine prints floating point numbers.
    """
    return F.md5(F.concat_ws("-", *[_key_text(_col(c), kind) for c, kind in parts]))


def exact_mean(c) -> Column:
    """Mean of a double column with up to eight decimals, summed exactly.

    The sum runs in ``decimal(38,8)`` so that it does not depend on the order
    in which partial sums are combined across partitions; only the final
    division is done in floating point.  NULLs are ignored; an all-NULL group
    gives NULL.
    """
    c = _col(c)
    return F.sum(c.cast("decimal(38,8)")).cast("double") / F.count(c)


def exact_sum(c) -> Column:
    """Sum of a double column, exact to eight decimals (see ``exact_mean``)."""
    return F.sum(_col(c).cast("decimal(38,8)")).cast("double")


def running_product(c, window: WindowSpec) -> Column:
    """Product of the values in the window's frame; zeros and negative values are fine, an empty frame gives NULL."""
    c = _col(c)
    size = F.exp(F.sum(F.when(c != 0, F.ln(F.abs(c))).otherwise(0.0)).over(window))
    sign = F.when(F.count_if(c < 0).over(window) % 2 == 1, -1.0).otherwise(1.0)
    return F.when(F.count_if(c == 0).over(window) > 0, F.lit(0.0)).otherwise(sign * size)


def ts_lit(value) -> Column:
    """A timestamp literal read in the session time zone (UTC).

    Accepts a date (its midnight), a naive datetime or ISO text.  Going
    through text keeps the value independent of the Python process's zone;
    Catalyst folds the cast, so the bound still reaches the Parquet scan.
    """
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp")


def date_lit(value) -> Column:
    """A date literal."""
    return F.lit(value.isoformat() if isinstance(value, dt.date) else str(value)).cast("date")
