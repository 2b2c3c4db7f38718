"""Ledger jobs: transactions per block, height-ordered files, whole block files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.operators import blocks as ops
from millstone.session import load_table, work_dir
from millstone.sources.files import file_digests


def group_block_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per block height with its distinct transactions sorted by hash."""
    return ops.group_transactions(load_table(spark, folder, "blocks"), load_table(spark, folder, "block_txs"))


def order_blocks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Grouped blocks written by ascending height across and within files, read back."""
    path = out_dir or work_dir(spark, "ordered_blocks")
    ops.order_by_height(group_block_transactions(spark, folder), path)
    return spark.read.parquet(path)


def ingest_block_file_folder(spark: SparkSession, path: str) -> DataFrame:
    """Height (from '<height>.blk'), byte length and SHA-256 of every block file."""
    return file_digests(spark, path, "*.blk").select(
        F.regexp_extract("path", r"([0-9]+)\.blk$", 1).cast("long").alias("height"), "length", "sha256")


def ledger_daily_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of initiation: transactions, coins moved, their value in cents, and how many reached a later day's block."""
    blocks = load_table(spark, folder, "blocks").select("height", F.substring("block_time", 1, 10).alias("block_date")).distinct()
    txs = load_table(spark, folder, "block_txs").distinct().join(blocks, "height")
    return txs.groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("txs"), F.sum(F.col("amount").cast("decimal(28,0)")).cast("decimal(38,0)").alias("amount"),
        F.count(F.when(F.col("exchange_rate").isNull(), 1)).alias("unpriced"),
        F.sum(F.col("amount").cast("double") * F.col("exchange_rate") / 1e8).alias("value"),
        F.count(F.when(F.col("block_date") > F.col("tx_date"), 1)).alias("delayed"))


LEDGER_DAILY_VALUE_SQL = """
WITH b AS (SELECT DISTINCT height, block_time FROM blocks), t AS (SELECT DISTINCT * FROM block_txs)
SELECT tx_date, count(*) AS txs, CAST(sum(amount) AS DECIMAL(38, 0)) AS amount, count(*) FILTER (exchange_rate IS NULL) AS unpriced,
       sum(CAST(amount AS DOUBLE) * exchange_rate / 1e8) AS value,
       count(*) FILTER (CAST(CAST(block_time AS TIMESTAMP) AS DATE) > CAST(tx_date AS DATE)) AS delayed
FROM t JOIN b USING (height) GROUP BY tx_date
"""

GROUP_BLOCK_TRANSACTIONS_SQL = """
WITH b AS (SELECT DISTINCT height, block_time, block_hash FROM blocks),
t AS (SELECT height, list_sort(list(DISTINCT {'tx_hash': tx_hash, 'amount': amount, 'exchange_rate': exchange_rate,
                                             'tx_date': tx_date})) AS txs FROM block_txs GROUP BY height)
SELECT b.height, b.block_time, b.block_hash, coalesce(t.txs, []) AS txs FROM b LEFT JOIN t USING (height)
"""

ORDER_BLOCKS_SQL = GROUP_BLOCK_TRANSACTIONS_SQL
