"""Joins that hold when one key has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key are spread over.
SPREAD = 16
#: Tables of up to about so many bytes are sent whole to every task's machine.
BROADCAST_BYTES = 64 << 20


def join_spread(rows: DataFrame, table: DataFrame, key: str | list[str], how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """Join ``rows`` with a table of one row per key (one column or several), each key's rows dealt to ``spread`` tasks.

    Adaptive execution does not split a hot key when the table comes straight
    from an aggregation, as word counts do.  Here every row draws one of
    ``spread`` places by a hash of its values, and the table has a copy for each.
    Both sides are shuffled: Spark judges a counted table by the size of the
    files behind it and would send all copies of a huge one through its driver.
    """
    dealt = rows.withColumn("_place", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)))
    copies = table.withColumn("_place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    return dealt.join(copies.hint("merge"), [*([key] if isinstance(key, str) else key), "_place"], how).drop("_place")


def join_lookup(rows: DataFrame, table: DataFrame, key: str, row_bytes: int = 100, most: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``rows`` with a stored table of one row per key: without moving the rows if the table is small, else spread.

    ``row_bytes`` is about what one row of the table takes in memory; small is up to ``most`` bytes.
    """
    if table.count() * row_bytes <= most:
        return rows.join(F.broadcast(table), key)
    return join_spread(rows, table, key)
