"""Deterministic pseudo-random numbers from a key.

``hash_unit(s)`` is the first 8 hex digits of MD5(UTF-8 s) read as an
integer and divided by 2^32, a number in [0, 1).  Splits and samples use
it instead of ``randomSplit``/``sample`` so that a row's fate depends only
on its key and a seed: it does not change with partitioning, retries or
lost executors, and SQL engines can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_unit(*parts) -> Column:
    """u(concat(parts)) in [0, 1); parts are columns or literal strings."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = F.concat(*[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def hash_int(text: Column, start: int) -> Column:
    """Hex digits start..start+7 (1-based) of MD5(text) as a non-negative integer."""
    return F.conv(F.substring(F.md5(text), start, 8), 16, 10).cast("long")
