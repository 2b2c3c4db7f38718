"""Markov chains over words (and over any ordered states).

A chain is two plain DataFrames: vertices ``(word)`` and weighted edges
``(src, dst, n, probability)``.  Sentences are found without gathering a
book into one row: each line is split at sentence ends, and a running
count of sentence ends over the book's lines says which sentence each
piece belongs to.  Only the pieces of one sentence are ever grouped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.operators.joins import join_spread

SENTENCE_END = r"[.!?]"
SPACE = r"\s+"
PERIOD = "."


def words_of(text: Column) -> Column:
    """Lower-cased white-space-separated words, empty pieces dropped."""
    return F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")


def sentences(lines: DataFrame, doc: str = "book_id", order: str = "line_no",
              text: str = "text") -> DataFrame:
    """Sentences of each document: (doc, sentence_no, words ending in '.').

    Lines are joined in ``order`` with single spaces, split at every '.',
    '!' and '?'; each piece is lower-cased and split on white space; pieces
    without words are dropped and every sentence ends with the word '.'.
    """
    pieces = F.split(F.col(text), SENTENCE_END, -1)
    before = Window.partitionBy(doc).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = (lines.select(doc, order, pieces.alias("_pieces"))
              .withColumn("_before", F.coalesce(F.sum(F.size("_pieces") - 1).over(before), F.lit(0))))
    parts = (staged.select(doc, order, "_before", F.posexplode("_pieces").alias("_j", "_piece"))
             .select(doc, (F.col("_before") + F.col("_j")).alias("_sent"), order,
                     words_of(F.col("_piece")).alias("_w"))
             .where(F.size("_w") > 0))
    grouped = parts.groupBy(doc, "_sent").agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col("_w").alias("w")))).alias("_parts"))
    numbered = Window.partitionBy(doc).orderBy("_sent")
    return grouped.select(
        doc, (F.row_number().over(numbered) - 1).cast("int").alias("sentence_no"),
        F.concat(F.flatten(F.transform("_parts", lambda p: p["w"])), F.array(F.lit(PERIOD))).alias("words"))


def vocabulary(sents: DataFrame, words: str = "words") -> DataFrame:
    """Distinct words of all sentences: the chain's vertex table."""
    return sents.select(F.explode(words).alias("word")).distinct()


def cyclic_ngrams(words: Column, order: int) -> Column:
    """Array of structs (s0..s{order-1}, dst): each word's next ``order`` words, wrapping."""
    k = F.size(words)
    names = [f"src{i + 1}" for i in range(order)] if order > 1 else ["src"]

    def at(i, off):
        return F.element_at(words, ((i + off) % k) + 1)

    return F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda i: F.struct(*[at(i, j).alias(names[j]) for j in range(order)], at(i, order).alias("dst")))


def ngram_counts(sents: DataFrame, order: int = 1, words: str = "words",
                 by: list[str] | None = None) -> DataFrame:
    """Occurrences of each cyclic (state, next word) over all sentences."""
    keys = [f"src{i + 1}" for i in range(order)] if order > 1 else ["src"]
    return (sents.select(*(by or []), F.inline(cyclic_ngrams(F.col(words), order)))
            .groupBy(*(by or []), *keys, "dst").agg(F.count(F.lit(1)).alias("n")))


def transition_probabilities(counts: DataFrame, state: list[str] | None = None) -> DataFrame:
    """n divided by the total of edges leaving the same state.

    Totals come from a map-side-combined aggregation joined back on the
    state; the edges of a hot state (the period) are dealt to several tasks.
    """
    state = state or ["src"]
    totals = counts.groupBy(*state).agg(F.sum("n").alias("_total"))
    return join_spread(counts, totals, state).select(
        *counts.columns, (F.col("n") / F.col("_total")).alias("probability"))


def top_successors(edges: DataFrame, n: int, seeds: DataFrame | None = None) -> DataFrame:
    """The n likeliest next words per source, ties by next word.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so a source with a huge fan-out is cut map-side.
    """
    if seeds is not None:
        edges = edges.join(seeds.select(F.col("word").alias("src")).distinct(), "src", "left_semi")
    w = Window.partitionBy("src").orderBy(F.col("probability").desc(), F.col("dst"))
    return (edges.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("src", F.col("rank").cast("int").alias("rank"), "dst", "probability"))


def busiest_sources(edges: DataFrame, count: int = 10) -> DataFrame:
    """Seed table (seed_no, word): the sources with the largest outgoing n, ties by word."""
    totals = edges.groupBy("src").agg(F.sum("n").alias("_out"))
    top = totals.orderBy(F.col("_out").desc(), F.col("src")).limit(count)
    w = Window.orderBy(F.col("_out").desc(), F.col("src"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("seed_no"), F.col("src").alias("word"))


def seed_table(spark: SparkSession, words: list[str]) -> DataFrame:
    """Seed table (seed_no, word) from a list, numbered in list order."""
    return spark.createDataFrame(list(enumerate(words)), "seed_no int, word string")


def continuation_tree(edges: DataFrame, seeds: DataFrame, widths: tuple[int, int] = (5, 4)) -> DataFrame:
    """Likeliest next words of each seed, then likeliest next words of each of those."""
    first = top_successors(edges, widths[0], seeds)
    second = top_successors(edges, widths[1])
    lvl1 = first.select(F.col("src").alias("seed"), F.col("rank").alias("rank1"),
                        F.col("dst").alias("word1"), F.col("probability").alias("_p1"))
    lvl2 = second.select(F.col("src").alias("word1"), F.col("rank").alias("rank2"),
                         F.col("dst").alias("word2"), F.col("probability").alias("_p2"))
    return lvl1.join(lvl2, "word1").select(
        "seed", "rank1", "word1", "rank2", "word2", (F.col("_p1") * F.col("_p2")).alias("probability"))


def _unlimited_walks(spark: SparkSession) -> None:
    """Walks end after a set number of steps, so they need no limit on visited rows."""
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")


def _view(df: DataFrame, stem: str) -> str:
    name = f"_{stem}_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(name)
    return name


def greedy_walks(edges: DataFrame, seeds: DataFrame, max_steps: int = 20) -> DataFrame:
    """Follow the single likeliest edge from each seed until '.' or max_steps moves.

    The walk is a recursive common table expression: each level joins the
    walkers to the rank-1 successor table, all inside one Spark plan.
    """
    spark = edges.sparkSession
    _unlimited_walks(spark)
    # each recursion level re-reads the successor table: materialise it once
    best = _view(top_successors(edges, 1).select("src", "dst").cache(), "best")
    seed_view = _view(seeds, "seeds")
    return spark.sql(f"""
        WITH RECURSIVE walk(seed, step, word) MAX RECURSION LEVEL {max_steps + 2} AS (
          SELECT word, 0, word FROM {seed_view}
          UNION ALL
          SELECT w.seed, w.step + 1, b.dst FROM walk w JOIN {best} b ON w.word = b.src
          WHERE w.word <> '{PERIOD}' AND w.step < {max_steps})
        SELECT seed, CAST(step AS INT) AS step, word FROM walk""")


def sampling_ranges(edges: DataFrame) -> DataFrame:
    """Per source, successors sorted by dst with [lo, hi) cumulative probability.

    The last successor's range is closed at 2.0 so rounding in the
    running sum can never leave a draw without a successor.
    """
    ordered = Window.partitionBy("src").orderBy("dst")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = Window.partitionBy("src").orderBy(F.col("dst").desc())
    hi = F.sum("probability").over(running)
    staged = edges.select("src", "dst", hi.alias("_hi"),
                          (F.row_number().over(last) == 1).alias("_last"))
    return staged.select(
        "src", "dst",
        F.coalesce(F.lag("_hi").over(ordered), F.lit(0.0)).alias("lo"),
        F.when(F.col("_last"), F.lit(2.0)).otherwise(F.col("_hi")).alias("hi"))


def random_walks(edges: DataFrame, seeds: DataFrame, seed: int = 42, sentences_: int = 3,
                 max_steps: int = 100) -> DataFrame:
    """Weighted random walks, one per seed row; draws hash seed, walk and step.

    Walk w starts at seed number w; at step t it draws
    u = hash_unit('<seed>:<w>:<t>') and moves to the first successor (by
    dst) whose running probability exceeds u.  It stops after visiting
    '.' ``sentences_`` times, the start included, or after max_steps moves.
    The draw depends on nothing but (seed, walk, step), so the output does
    not depend on partitioning or on retries.
    """
    spark = edges.sparkSession
    _unlimited_walks(spark)
    # each recursion level re-reads the ranges: materialise them once
    ranges = _view(sampling_ranges(edges).cache(), "ranges")
    seed_view = _view(seeds, "seeds")
    u = (f"CAST(conv(substr(md5(concat('{seed}:', CAST(w.walk AS STRING), ':', "
         f"CAST(w.step + 1 AS STRING))), 1, 8), 16, 10) AS BIGINT) / 4294967296.0")
    walked = spark.sql(f"""
        WITH RECURSIVE walk(walk, step, word, dots) MAX RECURSION LEVEL {max_steps + 2} AS (
          SELECT seed_no, 0, word, CASE WHEN word = '{PERIOD}' THEN 1 ELSE 0 END FROM {seed_view}
          UNION ALL
          SELECT w.walk, w.step + 1, r.dst, w.dots + CASE WHEN r.dst = '{PERIOD}' THEN 1 ELSE 0 END
          FROM walk w JOIN {ranges} r ON w.word = r.src AND r.lo <= {u} AND {u} < r.hi
          WHERE w.dots < {sentences_} AND w.step < {max_steps})
        SELECT walk, step, word FROM walk""")
    starts = seeds.select(F.col("seed_no").cast("int").alias("walk"), F.col("word").alias("start"))
    texts = walked.groupBy("walk").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step", "word"))),
                                 lambda s: s["word"]), " ").alias("text"))
    return starts.join(texts, "walk").select(F.col("walk").cast("int").alias("walk"), "start", "text")


def smooth(edges: DataFrame, vocabulary_size: DataFrame, lam: float = 1.0) -> DataFrame:
    """Additive smoothing of observed edges: (n + lam) / (total(src) + lam * V).

    Unseen pairs are never materialised (V x V would explode); each source
    instead carries ``unseen`` = lam / (total + lam * V), the probability of
    any one successor it was never seen with.
    """
    totals = edges.groupBy("src").agg(F.sum("n").alias("_total"))
    lamc = F.lit(float(lam))
    denom = F.col("_total") + lamc * F.col("V")
    return (join_spread(edges, totals, "src").crossJoin(F.broadcast(vocabulary_size))
            .select("src", "dst", "n", ((F.col("n") + lamc) / denom).alias("smoothed"),
                    (lamc / denom).alias("unseen")))


def smoothed_log_likelihood(pairs: DataFrame, lam: float = 1.0) -> DataFrame:
    """Mean smoothed log-likelihood of each document's transitions under each author.

    ``pairs`` holds (doc, author, src, dst, n) per document.  The author
    chain scoring a document excludes that document's own pairs.  Only
    pairs an author has seen need a join: an unseen pair contributes
    ln(lam / (total(src) + lam * V)), so the score is assembled from a
    per-document baseline plus corrections on matching pairs and states.
    """
    V = pairs.select(F.col("src").alias("w")).union(pairs.select("dst")).distinct().agg(
        F.count(F.lit(1)).alias("V"))
    docs = pairs.groupBy("doc", F.col("author").alias("doc_author")).agg(F.sum("n").alias("N_b"))
    authors = pairs.select("author").distinct()
    c_a = pairs.groupBy("author", "src", "dst").agg(F.sum("n").alias("c_a"))
    t_a = pairs.groupBy("author", "src").agg(F.sum("n").alias("t_a"))
    b_pairs = pairs.select("doc", F.col("author").alias("doc_author"), "src", "dst", F.col("n").alias("n_b"))
    b_states = b_pairs.groupBy("doc", "doc_author", "src").agg(F.sum("n_b").alias("t_b"))
    lamc = F.lit(float(lam))
    # matched pairs: n_b * ln(c' + lam) replaces n_b * ln(lam)
    own = F.col("author") == F.col("doc_author")
    pair_part = (b_pairs.join(c_a, ["src", "dst"])
                 .select("doc", "author", "n_b",
                         (F.col("c_a") - F.when(own, F.col("n_b")).otherwise(0)).alias("_c"))
                 .groupBy("doc", "author")
                 .agg(F.sum(F.col("n_b") * (F.log(F.col("_c") + lamc) - F.log(lamc))).alias("_pairs")))
    state_part = (b_states.join(t_a, "src").crossJoin(F.broadcast(V))
                  .select("doc", "author", "t_b",
                          (F.col("t_a") - F.when(own, F.col("t_b")).otherwise(0)).alias("_t"), "V")
                  .groupBy("doc", "author")
                  .agg(F.sum(F.col("t_b") * (F.log(F.col("_t") + lamc * F.col("V"))
                                             - F.log(lamc * F.col("V")))).alias("_states")))
    # every (document, author) pair gets a score, so the grid is the output itself
    grid = docs.crossJoin(authors).crossJoin(F.broadcast(V))
    scored = (grid.join(pair_part, ["doc", "author"], "left").join(state_part, ["doc", "author"], "left")
              .select("doc", "author",
                      ((F.col("N_b") * (F.log(lamc) - F.log(lamc * F.col("V")))
                        + F.coalesce("_pairs", F.lit(0.0)) - F.coalesce("_states", F.lit(0.0)))
                       / F.col("N_b")).alias("score")))
    w = Window.partitionBy("doc").orderBy(F.col("score").desc(), F.col("author"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def score_held_out(transitions: DataFrame) -> DataFrame:
    """Per book and chain order: how well training transitions foretell the held-out ones.

    ``transitions``: book_id, held, order, state (array of words), dst, n.
    hit_rate is the share of held-out words that followed their state most often
    in training (ties: the first by name; unseen states miss); score is the mean
    log-likelihood with one added to every count.
    """
    learnt = transitions.where("NOT held").groupBy("order", "state", "dst").agg(F.sum("n").alias("_c"))
    states = learnt.groupBy("order", "state").agg(
        F.sum("_c").alias("_total"), F.min(F.struct((-F.col("_c")).alias("c"), "dst"))["dst"].alias("_best"))
    size = transitions.select("dst").distinct().agg(F.count(F.lit(1)).alias("_V"))  # cyclic: every word follows another
    scored = (transitions.where("held").join(learnt, ["order", "state", "dst"], "left").join(states, ["order", "state"], "left")
              .crossJoin(F.broadcast(size)))
    chance = (F.coalesce("_c", F.lit(0)) + 1) / (F.coalesce("_total", F.lit(0)) + F.col("_V"))
    hits, tested = F.sum(F.when(F.col("dst") == F.col("_best"), F.col("n")).otherwise(0)), F.sum("n")
    return scored.groupBy("book_id", "order").agg(tested.alias("tested"), hits.alias("hits"), (hits / tested).alias("hit_rate"),
                                                  (F.sum(F.col("n") * F.log(chance)) / tested).alias("score"))
