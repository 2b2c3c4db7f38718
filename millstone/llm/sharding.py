"""A uniform random shuffle of all rows into shards whose sizes differ by one at most.

How many rows go from each input partition to each shard is drawn first, as
one random matrix: its rows add up to the partitions' sizes and its columns to
the shards', with exactly the odds that a shuffle of all rows would give
(multivariate hypergeometric).  Each partition then deals out its own rows in
random order, and each shard puts what it gets in random order again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.llm.common import id_and_text, stored
from millstone.session import load_table

SHARDS = 16
SEED = 20_240
#: Rows of a shard that are put in order together.
ORDERED_TOGETHER = 200_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows, drawn from good + bad ones, are good; numbers of any size.

    All counts whose odds a double can tell from zero lie within twelve standard
    deviations of the mean.  Their odds follow from one another by a ratio, and
    a random number picks one.
    """
    total = good + bad
    if not total or not sample:
        return 0
    mean = sample * good / total
    spread = 12 * (mean * bad / total * (total - sample) / max(1, total - 1)) ** 0.5 + 40
    low, high = max(0, sample - bad, int(mean - spread)), min(good, sample, int(mean + spread))
    k = np.arange(low, high, dtype=float)
    odds = np.r_[0.0, np.cumsum(np.log((good - k) / (k + 1)) + np.log((sample - k) / (bad - sample + k + 1)))]
    below = np.cumsum(np.exp(odds - odds.max()))
    return low + min(len(k), int(np.searchsorted(below, rng.random() * below[-1], side="right")))


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard."""
    rng, total = np.random.default_rng(seed), sum(sizes)
    room = [(total + s) // shards for s in range(shards)]
    out = np.zeros((len(sizes), shards), np.int64)
    for row, left in zip(out, sizes):
        others = sum(room)
        for s in range(shards):
            others -= room[s]
            row[s] = hypergeometric(rng, room[s], others, left)
            left -= int(row[s])
            room[s] -= int(row[s])
    return out


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: doc_id, size, text_crc32, shard and slot (its place there, from 0).

    size is the text's UTF-8 bytes plus 1; a null text counts as empty.
    Repeated rows are dealt out one by one.  One seed, read from the same
    files, gives one result.
    """
    rows = stored(spark, id_and_text(docs).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.spark_partition_id().alias("part")), "shard-rows")
    sizes = rows.groupBy("part").count().orderBy("part").collect()  # one row per input partition
    total = sum(r["count"] for r in sizes)
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed).cumsum(axis=1)
    bounds = spark.createDataFrame([(r.part, m) for r, m in zip(sizes, matrix.tolist())], "part int, bounds array<long>")

    draw = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    local = Window.partitionBy("part").orderBy("draw", "doc_id")
    sent = (draw.withColumn("turn", F.row_number().over(local) - 1).join(bounds, "part")
            .withColumn("shard", F.size(F.filter("bounds", lambda b: b <= F.col("turn")))))
    blocks = total // shards // ORDERED_TOGETHER + 1
    sent = stored(spark, sent.withColumn("draw", F.xxhash64(F.lit(seed + 1), "draw", "turn")).select(
        "doc_id", "size", "text_crc32", "shard", "draw", F.pmod(F.shiftright("draw", 20), F.lit(blocks)).alias("block")), "shard-sent")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = sent.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    again = Window.partitionBy("shard", "block").orderBy("draw", "doc_id")
    return (sent.withColumn("nth", F.row_number().over(again) - 1).join(first, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt out to 16 shards; ``law`` names what holds of the shards: equal row counts."""
    dealt = shuffle_into_shards(spark, load_table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
