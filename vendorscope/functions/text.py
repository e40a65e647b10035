"""Parsing numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent, and blanks
# allowed around it.  Anything else ('Unknown', '', 'n/a') is not a number.
_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def parse_volume(text: Column | str) -> Column:
    """Millilitres spelled by a Volume text as a double; NULL when it is not a number."""
    c = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(c, _NUMBER, 1)
    return F.when(digits != "", digits.cast("double"))
