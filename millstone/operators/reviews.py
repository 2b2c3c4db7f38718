"""Review cleaning, labelling and term weighting in long form."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstone.functions.text import word_runs
from millstone.operators.joins import join_spread
from millstone.session import work_dir

#: A term is frequent if it has at least one in so many of all rows; there are never more such terms than that.
FREQUENT_TERMS = 50_000


def clean_reviews(reviews: DataFrame, stop_words: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of raw reviews.

    Repeated deliveries of a review count once.  A review is valid when
    its score is only ASCII digits and its text has a non-space character;
    label = 1 when the score is above 5.  Tokens are lower-cased runs of
    letters, digits and underscore minus stop words, joined by spaces.
    """
    once = reviews.dropDuplicates(["review_id"])
    score_ok = F.coalesce(F.col("score").rlike(r"^[0-9]+\z"), F.lit(False))
    text_ok = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    reason = F.when(~score_ok, "bad score").when(~text_ok, "empty text")
    marked = once.withColumn("_reason", reason)
    valid = marked.where(F.col("_reason").isNull())
    score = F.col("score").try_cast("double")
    clean = valid.select(
        "review_id", score.alias("score"),
        F.when(score > 5, 1).otherwise(0).alias("label"),
        F.array_join(word_runs(F.col("text"), stop_words), " ").alias("tokens"))
    quarantine = marked.where(F.col("_reason").isNotNull()).select("review_id", F.col("_reason").alias("reason"))
    return clean, quarantine


def unrated_reviews(reviews: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """(review_id, tokens) of reviews with a text but without a valid score, as ``clean_reviews`` sees both."""
    score_ok = F.coalesce(F.col("score").rlike(r"^[0-9]+\z"), F.lit(False))
    text_ok = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return reviews.dropDuplicates(["review_id"]).where(~score_ok & text_ok).select(
        "review_id", F.array_join(word_runs(F.col("text"), stop_words), " ").alias("tokens"))


def term_counts(docs: DataFrame, key: str = "review_id", tokens: str = "tokens",
                min_chars: int = 1) -> DataFrame:
    """(key, term, tf) from space-joined token strings."""
    terms = F.filter(F.split(F.col(tokens), " "), lambda t: F.length(t) >= max(min_chars, 1))
    return (docs.select(key, F.explode(terms).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def tfidf(docs: DataFrame, key: str = "review_id", min_doc_freq: int = 50) -> DataFrame:
    """tf * ln((N+1)/(df+1)), 0 for terms in fewer than min_doc_freq documents.

    The counts are written once and read back.  Most rows belong to a few
    frequent terms, whose document counts are sent to the rows; only the rows
    of all other terms are shuffled.
    """
    n = docs.agg(F.count(F.lit(1)).alias("_N"))
    counted = term_counts(docs, key).crossJoin(F.broadcast(n))
    path = work_dir(docs.sparkSession, "term_counts")
    counted.write.parquet(path)
    tf = docs.sparkSession.read.schema(counted.schema).parquet(path)
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    often = F.col("df") >= tf.count() / FREQUENT_TERMS
    frequent = F.broadcast(dfreq.where(often))
    rare = join_spread(tf.join(frequent, "term", "left_anti"), dfreq.where(~often), "term", spread=1)
    return (tf.join(frequent, "term").unionByName(rare)
            .select(key, "term", "tf", "df",
                    F.when(F.col("df") >= min_doc_freq,
                           F.col("tf") * F.log((F.col("_N") + 1) / (F.col("df") + 1))).otherwise(F.lit(0.0)).alias("weight")))


def tfidf_unit(docs: DataFrame, key: str = "review_id", min_df: int = 5, min_chars: int = 2) -> DataFrame:
    """Smoothed idf plus one over terms in at least min_df documents, unit length per document."""
    tf = term_counts(docs, key, min_chars=min_chars)
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    n = docs.agg(F.count(F.lit(1)).alias("_N"))
    raw = (join_spread(tf, dfreq, "term").crossJoin(F.broadcast(n))
           .select(key, "term", (F.col("tf") * (F.log((F.col("_N") + 1) / (F.col("df") + 1)) + 1)).alias("_raw")))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("_raw") / norm).alias("weight"))


def hashed_counts(docs: DataFrame, key: str = "review_id", tokens: str = "tokens",
                  buckets: int = 1 << 20) -> DataFrame:
    """Term counts folded into hashed buckets (Murmur3 x86 32-bit, seed 42).

    ``HashingTF`` hashes that way; the column function ``hash`` does not,
    unless a term's length is a multiple of four bytes.
    """
    terms = docs.select(key, F.filter(F.split(F.col(tokens), " "), lambda t: t != "").alias("_terms"))
    counted = HashingTF(numFeatures=buckets, inputCol="_terms", outputCol="_tf").transform(terms)
    tf = F.unwrap_udt("_tf")
    return (counted.select(key, F.explode(F.arrays_zip(tf["indices"].alias("bucket"), tf["values"].alias("n"))).alias("_c"))
            .select(key, "_c.bucket", F.col("_c.n").cast("long").alias("n")))
