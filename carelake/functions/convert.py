"""Conversions from extract text to declared types.

Every conversion is a built-in Spark expression, so it runs inside whole-stage codegen.
Text is trimmed and must match the declared type's form completely; anything else
converts to NULL (or fails the load, when the caller asks for that). A regular
expression gates each ``try_cast`` so that Spark's more lenient casts (``12.0`` into an
integer, ``2021`` into a date) do not slip through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
OFFSET_TEXT = r"(Z|[+-][0-9]{2}:[0-9]{2})"
TIME_TEXT = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]" + TIME_TEXT + r"\s*" + OFFSET_TEXT + r"?)?$"
TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)\s*" + OFFSET_TEXT + r"?$"
HEX_TEXT = r"^0[xX]([0-9a-fA-F]{2})+$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def blank_to_null(c: Column) -> Column:
    """NULL when the text is NULL, empty or only blanks; otherwise the text unchanged."""
    return F.when(F.trim(c) != "", c)


def text_to_type(c: Column, dtype: T.DataType) -> Column:
    """Convert extract text to ``dtype``; NULL when the trimmed text is not of its form."""
    t = F.trim(c)
    if isinstance(dtype, T.StringType):
        return blank_to_null(c)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        # try_cast accepts exactly an optional sign and ASCII digits within range.
        return t.try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(t.rlike(FLOAT_TEXT), t.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(t.rlike(DATE_TEXT), F.substring(t, 1, 10).try_cast(dtype))
    if isinstance(dtype, T.TimestampType):
        base = F.regexp_extract(t, TIMESTAMP_TEXT, 1)
        offset = F.regexp_extract(t, TIMESTAMP_TEXT, 3)
        zoned = F.concat(base, F.when(offset == "", F.lit("Z")).otherwise(offset))
        return F.when(t.rlike(TIMESTAMP_TEXT), zoned.try_cast(dtype))
    if isinstance(dtype, T.BinaryType):
        # try_to_binary rejects non-hex digits; the prefix and an even digit count are checked here.
        digits = F.substring(t, 3, 1 << 30)
        well_formed = F.substring(t, 1, 2).isin("0x", "0X") & (F.length(digits) > 0) & (F.length(digits) % 2 == 0)
        return F.when(well_formed, F.try_to_binary(digits, F.lit("hex")))
    raise ValueError(f"no conversion to {dtype.simpleString()}")


def value_to_type(c: Column, source: T.DataType, dtype: T.DataType) -> Column:
    """Convert an extract column of any type to ``dtype``.

    Text follows :func:`text_to_type`. Typed extract columns (integers written by the
    feed as numbers) keep their value when it fits the target, else NULL.
    """
    if isinstance(source, T.StringType):
        return text_to_type(c, dtype)
    if isinstance(dtype, T.StringType):
        return c.cast(dtype)
    if isinstance(source, _INTEGRAL) and isinstance(dtype, (T.DateType, T.TimestampType, T.BinaryType)):
        return F.lit(None).cast(dtype)
    return c.try_cast(dtype)


def present(c: Column, source: T.DataType) -> Column:
    """True when the extract holds a value: non-NULL and, for text, not blank."""
    if isinstance(source, T.StringType):
        return F.coalesce(F.trim(c) != "", F.lit(False))
    return c.isNotNull()
