"""Checking rows of text fields, as JSON or CSV files hold them, against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructType, TimestampType

#: A number as JSON writes it.
NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def typed(text: Column, kind: DataType) -> Column:
    """The value that a text stands for, NULL where it stands for none of that type: numbers must be
    finite, and whole for whole-number types, and times are UTC."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, TimestampType):
        return text.try_cast("timestamp")
    if isinstance(kind, DoubleType):
        number = text.try_cast("double")
        return F.when(text.rlike(NUMBER) & (F.abs(number) < float("inf")), number)
    if isinstance(kind, (LongType, IntegerType)):
        number = text.try_cast("decimal(38,10)")
        return F.when(text.rlike(NUMBER) & (number == F.floor(number)), number.try_cast(kind))
    raise TypeError(f"no rule for {kind.simpleString()}")


def text_fields(schema: StructType) -> str:
    """The schema's fields as text, to parse rows with before they are checked."""
    return ", ".join(f"`{f.name}` string" for f in schema)


def typed_row(values: Column, schema: StructType) -> Column:
    """The struct of typed values that a struct of ``text_fields(schema)`` stands for."""
    return F.struct(*[typed(values[f.name], f.dataType).alias(f.name) for f in schema])


def row_errors(keys: Column, values: Column, row: Column, schema: StructType, required: list[str]) -> Column:
    """What is wrong with a row: 'missing NAME', 'bad value NAME' and 'unknown field NAME', each once.

    ``keys`` are the names that the row gives, ``values`` a struct of ``text_fields(schema)``, and
    ``row`` its ``typed_row``; given as a column, it is worked out once for the errors and the rows.
    Fields that are not ``required`` may be missing or null.  A row without keys is 'not an object'.
    """
    missing = [F.when(values[n].isNull(), F.lit(f"missing {n}")) for n in required]
    bad = [F.when(values[f.name].isNotNull() & row[f.name].isNull(), F.lit(f"bad value {f.name}")) for f in schema]
    unknown = F.transform(F.array_except(keys, F.array(*map(F.lit, schema.fieldNames()))), lambda k: F.concat(F.lit("unknown field "), k))
    return F.when(keys.isNull(), F.array(F.lit("not an object"))).otherwise(F.concat(F.array_compact(F.array(*missing, *bad)), unknown))
