"""Text dumps of 2-D points, one ``(x, y)`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millstone.functions.numbers import NUMBER

POINT_LINE = rf"^\s*\(\s*({NUMBER})\s*,\s*({NUMBER})\s*\)\s*\z"


def other_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """The lines that ``read_points`` drops."""
    return lines.where(~F.coalesce(F.col(text).rlike(POINT_LINE), F.lit(False)))


def read_points(lines: DataFrame, text: str = "line",
                observation: Observation | None = None) -> DataFrame:
    """Keep lines that are exactly '(' number ',' number ')' as (x, y) doubles.

    Other columns of ``lines`` are kept.  When an ``Observation`` is given,
    the numbers of read and dropped lines are recorded while the data is
    scanned (``observation.get`` after the first action), at no extra pass.
    """
    ok = F.col(text).rlike(POINT_LINE)
    parsed = lines.withColumn("_ok", ok)
    if observation is not None:
        parsed = parsed.observe(observation, F.count(F.lit(1)).alias("lines"),
                                F.count(F.when(~F.col("_ok"), 1)).alias("dropped"))
    keep = [c for c in lines.columns if c != text]
    return parsed.where("_ok").select(
        *keep,
        F.regexp_extract(text, POINT_LINE, 1).cast("double").alias("x"),
        F.regexp_extract(text, POINT_LINE, 2).cast("double").alias("y"))
