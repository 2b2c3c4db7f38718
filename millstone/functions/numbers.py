"""Strict number parsing for text fields.

A number is an optionally signed decimal with optional fraction and
optional exponent, e.g. ``-3``, ``2.5``, ``.5``, ``1.5e7``.  ``NaN`` and
``Infinity`` are not numbers, although a plain cast would accept them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted number syntax, as a regular expression without anchors.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_number(text: Column, allow_space: bool = True) -> Column:
    """The double value of ``text`` when it is a number, else null."""
    pattern = rf"^\s*{NUMBER}\s*\z" if allow_space else rf"^{NUMBER}\z"
    stripped = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.when(text.rlike(pattern), stripped.try_cast("double"))
