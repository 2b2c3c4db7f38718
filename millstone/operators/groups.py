"""Groups of ids that chains of links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.session import checkpoint_root


def connected_ids(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, group_id) for every id in ``links`` (columns a and b) that is linked to another one.

    ``group_id`` is the smallest id that a chain of links reaches.  Every round
    links the neighbours of each id to the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars around the smallest ids
    are left.  Long chains shrink fast, and no group is ever gathered in one
    row.  Tables are checkpointed before joins, so that Spark can split an id
    with very many links.
    """
    checkpoint_root(spark)
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = links.where("a <> b").select(high, low).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("group_id")).union(edges.select("v", "v").distinct())
        state = now
        smallest = (edges.union(edges.select("v", "u")).groupBy("u").agg(F.min("v").alias("m"))
                    .select(F.col("u").alias("v"), F.least("u", "m").alias("m")).checkpoint())
        larger = edges.join(smallest, "v").select("u", F.col("m").alias("v")).distinct().checkpoint()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        edges = (larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest).distinct().checkpoint())
