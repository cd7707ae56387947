"""Scalar column functions of the sales job.

All are plain ``Column`` expressions, so they run inside whole-stage code
generation and can be pushed down or folded by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmith.config import DAY_FORMAT, FALLBACK_RATE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(price: Column | str, quantity: Column | str) -> Column:
    """GBP amount of a line: price times quantity, negative for refunds, null if either is."""
    return _col(price) * _col(quantity)


def sale_day(ts: Column | str) -> Column:
    """The wall-clock day of a TIMESTAMP_NTZ, as a DATE; no zone conversion."""
    return F.to_date(_col(ts).cast("timestamp_ntz"))


def day_text(ts: Column | str) -> Column:
    """The wall-clock day as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(_col(ts).cast("timestamp_ntz"), DAY_FORMAT)


def fill_rate(rate: Column | str, default: float = FALLBACK_RATE) -> Column:
    """The feed rate, or ``default`` when there is none; NaN counts as none."""
    return F.coalesce(F.nanvl(_col(rate).cast("double"), F.lit(None).cast("double")), F.lit(float(default)))


def convert_currency(amount: Column | str, rate: Column | str) -> Column:
    """THB amount: the GBP amount times the rate, null when the amount is."""
    return _col(amount) * _col(rate)


def nulls_last_key(*cols: Column | str) -> list[Column]:
    """Struct fields that sort ``cols`` ascending with nulls last.

    Spark orders structs field by field with nulls first; preceding every
    value with its null flag turns that into nulls last.
    """
    out: list[Column] = []
    for c in cols:
        c = _col(c)
        out.append(c.isNull())
        out.append(c)
    return out


def month_text(day: Column | str) -> Column:
    """``yyyy-MM`` of a ``yyyy-MM-dd`` text day."""
    return F.substring(_col(day), 1, 7)


def plain_number_text(c: Column) -> Column:
    """Shortest round-trip text of a double, always in plain decimal notation."""
    text = c.cast("string")
    plain = F.regexp_replace(text.cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return F.when(text.contains("E"), plain).otherwise(text)


def format_output_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Render ``column`` as ``yyyy-MM-dd`` text when it is a date or timestamp; other types pass through."""
    kind = df.schema[column].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return df.withColumn(column, F.date_format(F.col(column), DAY_FORMAT))
    return df
