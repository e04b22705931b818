"""Column expressions shared by the jobs. All stay inside Spark's code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that it never fails a range rule and equals a null when comparing rows."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_true(condition: Column) -> Column:
    """A rule fires only when its condition is true; null (unknown) keeps the row."""
    return F.coalesce(condition, F.lit(False))


def to_storage(c: Column | str, data_type: T.DataType) -> Column:
    """Cast a computed double to its stored type.

    Decimal casts take the shortest decimal text of the double and round half
    away from zero; values that do not fit or are not finite become null.
    """
    c = col_of(c)
    if isinstance(data_type, (T.DecimalType, T.ShortType, T.IntegerType, T.LongType)):
        return c.try_cast(data_type)
    return c.cast(data_type)


def mean_of(c: Column | str) -> Column:
    """Mean of the non-null values as double, exact over stored decimals; null when there are none."""
    c = col_of(c)
    return (F.sum(c).cast("double") / F.count(c)).cast("double")


def js_round(c: Column) -> Column:
    """Round to the nearest integer with halves toward positive infinity, as browsers do."""
    return F.floor(c + F.lit(0.5)).cast("long")


def iso_text(ts: Column | str) -> Column:
    """Timestamp as YYYY-MM-DDTHH:MM:SS, with .ffffff only when the microseconds are not zero."""
    ts = col_of(ts)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(micros == F.lit("000000"), whole).otherwise(F.concat(whole, F.lit("."), micros))
    )


def minute_text(ts: Column | str) -> Column:
    """Timestamp cut to the minute, written YYYY-MM-DDTHH:MM."""
    return F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm")


def in_window(ts: Column | str, start=None, end=None) -> Column:
    """Half-open time window start <= ts < end; either side applies only when given."""
    ts = col_of(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts < F.lit(end).cast("timestamp_ntz"))
    return cond


def shortest_text(c: Column | str, data_type: T.DataType) -> Column:
    """Value as CSV text: shortest round-trip decimal for numbers, integers without '.0',
    true/false for booleans, null kept as null."""
    c = col_of(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
        return F.when(c.isNull(), F.lit(None).cast("string")).when(
            whole, c.cast("long").cast("string")
        ).otherwise(F.regexp_replace(c.cast("string"), "E", "e"))
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(data_type, T.DecimalType):
        # Stored decimals print as numbers: trailing zeros and a bare point go.
        text = c.cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(trimmed)
    if isinstance(data_type, T.TimestampNTZType):
        return iso_text(c)
    return c.cast("string")


def csv_field(text: Column) -> Column:
    """Quote a CSV field when it holds a double quote, comma or newline; inner quotes doubled."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[",\n]'), quoted).otherwise(text)
