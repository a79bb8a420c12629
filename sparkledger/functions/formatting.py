"""Display and export formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ._cols import as_col


def format_iso_date(c) -> Column:
    """Date as ``YYYY-MM-DD``."""
    return F.date_format(as_col(c), "yyyy-MM-dd")


def format_currency(c) -> Column:
    """``$`` followed by the value rounded half away from zero to two decimals,
    with thousands commas; negatives read ``$-250.75``."""
    return F.concat(F.lit("$"), F.format_number(F.round(as_col(c), 2), 2))


def format_fixed(c) -> Column:
    """Two decimals, no thousands separators.

    Halves round to even on the value's shortest decimal form, so the exact
    binary tie ``0.125`` gives ``0.12`` as printf-style formatting does.  A
    double such as ``2.675`` (binary 2.67499...) gives ``2.68`` here, where a
    formatter working on the binary expansion prints ``2.67``.
    """
    return F.bround(as_col(c), 2).cast("decimal(38,2)").cast("string")


def format_plain_amount(c) -> Column:
    """A ``decimal(18,2)`` amount written with exactly two decimals."""
    return as_col(c).cast("decimal(38,2)").cast("string")


def display_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn every column into display text by its type.

    Strings stay as they are, decimals are money, dates are ISO, other numbers
    get two fixed decimals; NULL and unsupported types become ``''``.  Columns
    named in ``keep`` pass through unchanged.
    """
    out = []
    for field in df.schema.fields:
        name = field.name
        if name in keep:
            out.append(F.col(name))
            continue
        dtype = field.dataType
        if isinstance(dtype, T.StringType):
            text = F.col(name)
        elif isinstance(dtype, T.DecimalType):
            text = format_currency(name)
        elif isinstance(dtype, T.DateType):
            text = format_iso_date(name)
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            text = format_fixed(name)
        elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            text = F.col(name).cast("string")
        else:
            text = F.lit(None).cast("string")
        out.append(F.coalesce(text, F.lit("")).alias(name))
    return df.select(*out)
