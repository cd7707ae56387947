"""Stable invented customer names.

A pseudonym is a keyed hash of the customer number: equal numbers give equal
names in every run with the same salt, another salt changes every name, and
the hash is rendered in letters only, so no digit of the number survives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digits 0-9 are spelt as the letters g-p, so the rendered hash has no digits.
_HEX_DIGITS = "0123456789"
_DIGIT_LETTERS = "ghijklmnop"


def customer_number_text(customer_no: Column | str) -> Column:
    """Canonical text of a DOUBLE customer number (``12345.0`` -> ``12345.000000``)."""
    c = F.col(customer_no) if isinstance(customer_no, str) else customer_no
    return c.cast("decimal(38,6)").cast("string")


def pseudonym(customer_no: Column | str, salt: str) -> Column:
    """``Customer <letters>``: the whole salted SHA-256 of the number, so different numbers keep different names."""
    digest = F.sha2(F.concat(F.lit(salt), F.lit("\u0001"), customer_number_text(customer_no)), 256)
    word = F.translate(digest, _HEX_DIGITS, _DIGIT_LETTERS)
    return F.concat(F.lit("Customer "), F.initcap(word))
