"""Question-pair corpora, word weights, document vectors and pair features.

Documents are (id, side) rows of word arrays.  Lookups against word
tables (weights, vectors) are equi-joins on the exploded words, never
driver-side dictionaries, so vocabularies of any size work; adaptive
execution broadcasts a small table, and a hot word's rows are spread over
several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millstone.functions.text import split_chars, split_words
from millstone.operators.joins import BROADCAST_BYTES, join_lookup, join_spread
from millstone.session import work_dir

#: Vectors of up to this length are added up number by number, longer ones as a whole.
SHORT_VECTOR = 8


def validate_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): both questions with text and a 0/1 label.

    The quarantine holds the id and the reason of every rejected row.
    """
    q1, q2, lab = F.col("question1"), F.col("question2"), F.col("is_duplicate")
    reason = (F.when(q1.isNull(), "question1 missing")
              .when(~q1.rlike(r"\S"), "question1 empty")
              .when(q2.isNull(), "question2 missing")
              .when(~q2.rlike(r"\S"), "question2 empty")
              .when(lab.isNull() | ~lab.isin(0, 1), "bad label"))
    marked = pairs.withColumn("_reason", reason)
    valid = marked.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = marked.where(F.col("_reason").isNotNull()).select("id", F.col("_reason").alias("reason"))
    return valid, quarantine


def sides(pairs: DataFrame, text: Column | None = None, key: str = "id",
          extra: tuple = ()) -> DataFrame:
    """One row per pair and side: (key, side, question), side 1 or 2."""
    return pairs.select(key, *extra, F.inline(F.array(
        F.struct(F.lit(1).alias("side"), F.col("question1").alias("question")),
        F.struct(F.lit(2).alias("side"), F.col("question2").alias("question")))))


def units(text: Column, unit: str = "word") -> Column:
    if unit == "word":
        return split_words(text)
    if unit == "char":
        return split_chars(text)
    raise ValueError(f"unit must be 'word' or 'char', not {unit!r}")


def rarity_weights(docs: DataFrame, words: str = "words", eps: float = 10000.0,
                   min_count: int = 1) -> DataFrame:
    """Per distinct token: corpus count and weight 1 / (count + eps), 0 below min_count."""
    counts = docs.select(F.explode(words).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.withColumn("weight", F.when(F.col("count") < min_count, F.lit(0.0))
                             .otherwise(1.0 / (F.col("count") + F.lit(float(eps)))))


def token_weights(docs: DataFrame, weights: DataFrame, keys: list[str], words: str = "words") -> DataFrame:
    """Every word occurrence with its 0-based position and weight; unknown words skipped."""
    occ = docs.select(*keys, F.posexplode(words).alias("pos", "token"))
    return join_spread(occ, weights.select("token", "weight"), "token").select(
        *keys, F.col("pos").cast("int").alias("pos"), "token", "weight")


def weight_totals(docs: DataFrame, weights: DataFrame, keys: list[str], words: str = "words") -> DataFrame:
    """Per document: total and mean word weight (0 and 0 without words)."""
    occ = docs.select(*keys, F.explode(words).alias("token"))
    per = (join_spread(occ, weights.select("token", "weight"), "token", "left")
           .groupBy(*keys).agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("_total")))
    return (docs.select(*keys, F.size(words).alias("_n")).join(per, keys, "left")
            .select(*keys, F.coalesce("_total", F.lit(0.0)).alias("total"),
                    F.when(F.col("_n") > 0, F.coalesce("_total", F.lit(0.0)) / F.col("_n"))
                    .otherwise(F.lit(0.0)).alias("mean")))


def jaccard(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| of the distinct elements; 0 when both are empty."""
    union = F.size(F.array_union(F.array_distinct(a), F.array_distinct(b)))
    return F.when(union == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(a, b)) / union)


def vector_length(vectors: DataFrame) -> int:
    """How many numbers the word vectors have; 1 if there are none."""
    one = vectors.select(F.size("vector").alias("n")).first()
    return one.n if one else 1


def _add_neighbours(occ: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, vector): vectors of one ``_doc`` that lie next to each other, added up."""
    def add_up(batches):
        for batch in batches:
            if batch.num_rows:
                doc = batch.column("_doc").to_numpy()
                first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
                sums = np.add.reduceat(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(doc), -1), first)
                ends = pa.array(np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(first)) for k in keys),
                                                  pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))], names=[*keys, "vector"])
    fields = occ.select(*keys, "vector").schema.fields
    return occ.where("vector IS NOT NULL").select(*keys, "_doc", "vector").mapInArrow(add_up, StructType(fields))


def embed(docs: DataFrame, vectors: DataFrame, keys: list[str], words: str = "words",
          dim: int | None = 3, weights: DataFrame | None = None) -> DataFrame:
    """Sum and mean of word vectors per document, optionally weighted per word.

    Without ``dim``, the vectors tell how long they are.

    The mean divides by the document's word count (words without a vector
    count too); a document without words gets zero vectors.
    """
    table = vectors.select("word", "vector")
    if weights is not None:
        table = table.join(weights.select(F.col("token").alias("word"), "weight"), "word", "left").select(
            "word", F.transform("vector", lambda x: x * F.coalesce("weight", F.lit(0.0))).alias("vector"))
    path = work_dir(docs.sparkSession, "word_table")
    table.write.parquet(path)
    table = docs.sparkSession.read.parquet(path)
    dim = dim or vector_length(table)
    # With the vectors at hand, each task adds up its documents before anything is shuffled.
    occ = docs.select(*keys, F.monotonically_increasing_id().alias("_doc"), words).select(*keys, "_doc", F.explode(words).alias("word"))
    occ = join_lookup(occ, table, "word", 8 * dim + 100, BROADCAST_BYTES)
    if dim <= SHORT_VECTOR:
        total = F.array(*[F.sum(F.col("vector")[i]) for i in range(dim)])
    else:
        occ, total = _add_neighbours(occ, keys), vector_to_array(Summarizer.sum(array_to_vector("vector")))
    per = occ.groupBy(*keys).agg(total.alias("_sum"))
    joined = docs.select(*keys, F.size(words).alias("_n")).join(per, keys, "left")
    sums = F.coalesce("_sum", F.array_repeat(F.lit(0.0), dim))
    return joined.select(*keys, sums.alias("sum_vec"), F.transform(
        sums, lambda s: F.when(F.col("_n") > 0, s / F.col("_n")).otherwise(F.lit(0.0))).alias("mean_vec"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def cosine_distance(a: Column, b: Column) -> Column:
    """1 - cos(a, b), never below 0; 1.0 when either vector is zero."""
    na, nb = F.sqrt(dot(a, a)), F.sqrt(dot(b, b))
    return F.when((na == 0) | (nb == 0), F.lit(1.0)).otherwise(F.greatest(1.0 - dot(a, b) / (na * nb), F.lit(0.0)))


def sq_euclidean(a: Column, b: Column) -> Column:
    """Sum of squared component differences."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def signature(vec: Column, divisor: float | None = None, dim: int = 3) -> tuple[Column, Column]:
    """(squared norm, cosine with the all-ones vector); a zero vector gives (0, 0)."""
    sq = dot(vec, vec)
    total = F.aggregate(vec, F.lit(0.0), lambda acc, v: acc + v)
    div = F.lit(float(divisor if divisor is not None else dim ** 0.5))
    return sq, F.when(sq == 0, F.lit(0.0)).otherwise(total / (F.sqrt(sq) * div))


def augmented_tfidf(docs: DataFrame, keys: list[str], words: str = "words") -> DataFrame:
    """(0.5 + 0.5 * count / max count in document) * ln(N / df), long form.

    N counts every document, with or without words.
    """
    counts = docs.select(*keys, F.explode(words).alias("word")).groupBy(*keys, "word").agg(
        F.count(F.lit(1)).alias("_c"))
    top = counts.groupBy(*keys).agg(F.max("_c").alias("_max"))
    df_ = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("_N"))
    return (join_spread(counts.join(top, keys), df_, "word").crossJoin(F.broadcast(n_docs))
            .select(*keys, "word",
                    ((0.5 + 0.5 * F.col("_c") / F.col("_max")) * F.log(F.col("_N") / F.col("_df"))).alias("weight")))
