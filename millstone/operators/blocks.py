"""Ledger blocks: transactions grouped under their block, files laid out by height."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TX_FIELDS = ["tx_hash", "amount", "exchange_rate", "tx_date"]


def group_transactions(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """One row per block height with its sorted, distinct transactions.

    Repeated deliveries count once (``collect_set`` drops them map-side);
    a block without transactions gets an empty array, and transactions of
    unknown blocks are left out.  A block's set is bounded by the block.
    """
    heads = blocks.dropDuplicates(["height"]).select("height", "block_time", "block_hash")
    grouped = txs.groupBy("height").agg(
        F.array_sort(F.collect_set(F.struct(*TX_FIELDS))).alias("txs"))
    empty = F.array().cast(grouped.schema["txs"].dataType)
    return heads.join(grouped, "height", "left").select(
        "height", "block_time", "block_hash", F.coalesce("txs", empty).alias("txs"))


def order_by_height(df: DataFrame, path: str, height: str = "height") -> str:
    """Write ``df`` so each file holds one contiguous height range, sorted within.

    Range partitioning samples the heights to cut balanced, non-overlapping
    ranges; rows of one height always land in the same range.
    """
    (df.repartitionByRange(height).sortWithinPartitions(height)
     .write.parquet(path))
    return path
