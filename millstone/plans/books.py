"""Text jobs on novels (``book_lines``): word counts and word chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.functions.hashing import hash_unit
from millstone.operators import chains
from millstone.session import checkpoint_root, load_table, work_dir


def books(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "book_lines")


def book_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive counts of white-space-separated tokens over all lines."""
    tokens = books(spark, folder).select(
        F.explode(F.filter(F.split("text", r"\s+"), lambda t: t != "")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def book_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word sentences per book, each ending in a '.' word."""
    return chains.sentences(books(spark, folder))


def book_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-case words of all books, '.' included."""
    return chains.vocabulary(book_sentences(spark, folder))


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent word pairs, each sentence's final '.' linking to its first word."""
    return chains.ngram_counts(book_sentences(spark, folder), order=1)


def word_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Edge table (src, dst, n, probability) of the word chain."""
    return chains.transition_probabilities(bigram_counts(spark, folder))


def build_word_chain(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the vertex and edge tables of the word chain; return the edges.

    Sentences are computed once and materialised, then both tables are
    derived from them and written side by side.
    """
    path = out_dir or work_dir(spark, "word_chain")
    sents = book_sentences(spark, folder)
    sents.write.parquet(f"{path}/sentences")
    sents = spark.read.parquet(f"{path}/sentences")
    chains.vocabulary(sents).write.parquet(f"{path}/vertices")
    edges = chains.transition_probabilities(chains.ngram_counts(sents, order=1))
    edges.write.parquet(f"{path}/edges")
    return spark.read.parquet(f"{path}/edges")


def _seeds(spark, edges, seeds):
    return chains.seed_table(spark, seeds) if seeds else chains.busiest_sources(edges, 10)


def top_successors(spark: SparkSession, folder: str, n: int = 5,
                   seeds: list[str] | None = None) -> DataFrame:
    """The n likeliest next words of each seed (default: every vertex)."""
    edges = word_chain(spark, folder)
    return chains.top_successors(edges, n, chains.seed_table(spark, seeds) if seeds else None)


def continuation_tree(spark: SparkSession, folder: str, seeds: list[str] | None = None,
                      widths: tuple[int, int] = (5, 4)) -> DataFrame:
    """Two-level tree of likeliest continuations from each seed word."""
    edges = word_chain(spark, folder).cache()
    return chains.continuation_tree(edges, _seeds(spark, edges, seeds), widths)


def greedy_sentences(spark: SparkSession, folder: str, seeds: list[str] | None = None,
                     max_steps: int = 20) -> DataFrame:
    """From each seed, follow the likeliest edge until '.' or max_steps moves."""
    edges = word_chain(spark, folder).cache()
    return chains.greedy_walks(edges, _seeds(spark, edges, seeds), max_steps)


def generate_text(spark: SparkSession, folder: str, seeds: list[str] | None = None,
                  seed: int = 42, sentences: int = 3, max_steps: int = 100) -> DataFrame:
    """Reproducible weighted random walks on the word chain, one text per seed.

    The edge table is checkpointed first: every step of the walk reads it,
    and a cut lineage keeps those reads from re-deriving the chain.
    """
    checkpoint_root(spark)
    edges = word_chain(spark, folder).checkpoint()
    return chains.random_walks(edges, _seeds(spark, edges, seeds), seed, sentences, max_steps)


def second_order_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of the next word given the previous two words."""
    counts = chains.ngram_counts(book_sentences(spark, folder), order=2)
    return chains.transition_probabilities(counts, ["src1", "src2"])


def compare_chain_orders(spark: SparkSession, folder: str, seed: int = 42, train_share: float = 0.7) -> DataFrame:
    """How well chains that remember one and two words foretell held-out sentences of each book."""
    unit = hash_unit(F.lit(f"{seed}:"), F.concat_ws(":", F.col("book_id").cast("string"), F.col("sentence_no").cast("string")))
    sents = book_sentences(spark, folder).withColumn("held", unit >= train_share)
    by = ["book_id", "held"]
    one = chains.ngram_counts(sents, 1, by=by).select(*by, F.lit(1).alias("order"), F.array("src").alias("state"), "dst", "n")
    two = chains.ngram_counts(sents, 2, by=by).select(*by, F.lit(2).alias("order"), F.array("src1", "src2").alias("state"), "dst", "n")
    path = work_dir(spark, "transitions")  # read three times below
    one.union(two).write.parquet(path)
    return chains.score_held_out(spark.read.parquet(path))


def smoothed_transitions(spark: SparkSession, folder: str, lam: float = 1.0) -> DataFrame:
    """Additively smoothed word-chain probabilities, with the mass left for unseen successors."""
    sents = book_sentences(spark, folder)
    vocab = chains.vocabulary(sents).agg(F.count(F.lit(1)).alias("V"))
    return chains.smooth(chains.ngram_counts(sents, order=1), vocab, lam)


def attribute_author(spark: SparkSession, folder: str, lam: float = 1.0) -> DataFrame:
    """Rank authors for each book by the mean smoothed log-likelihood of its word pairs."""
    lines = books(spark, folder)
    sents = chains.sentences(lines).join(
        lines.select("book_id", "author").distinct(), "book_id")
    pairs = chains.ngram_counts(sents, order=1, by=["book_id", "author"]).withColumnRenamed("book_id", "doc")
    scored = chains.smoothed_log_likelihood(pairs, lam)
    return scored.select(F.col("doc").alias("book_id"), "author", "score", "rank")


_SENTENCES_SQL = r"""
WITH b AS (SELECT book_id, regexp_split_to_array(lower(string_agg(text, ' ' ORDER BY line_no)), '[.!?]') AS ps
           FROM book_lines GROUP BY book_id),
p AS (SELECT book_id, i, list_filter(regexp_split_to_array(ps[i], '\s+'), lambda w: w <> '') AS w
      FROM b, range(1, len(ps) + 1) r(i)),
s AS (SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY i) - 1 AS INTEGER) AS sentence_no,
             list_append(w, '.') AS words FROM p WHERE len(w) > 0)
"""

BOOK_SENTENCES_SQL = _SENTENCES_SQL + "SELECT * FROM s"

BOOK_VOCABULARY_SQL = _SENTENCES_SQL + "SELECT DISTINCT unnest(words) AS word FROM s"

BOOK_WORD_COUNT_SQL = r"""
SELECT token, count(*) AS n FROM (
  SELECT unnest(list_filter(regexp_split_to_array(text, '\s+'), lambda t: t <> '')) AS token FROM book_lines)
GROUP BY token
"""

_PAIRS_SQL = _SENTENCES_SQL + """,
x AS (SELECT book_id, words, len(words) AS k FROM s),
pr AS (SELECT book_id, words[i + 1] AS src, words[((i + 1) % k) + 1] AS dst FROM x, range(0, k) r(i)),
c AS (SELECT src, dst, count(*) AS n FROM pr GROUP BY src, dst),
e AS (SELECT src, dst, n, n / sum(n) OVER (PARTITION BY src) AS probability FROM c)
"""

BIGRAM_COUNTS_SQL = _PAIRS_SQL + "SELECT src, dst, n FROM c"

BUILD_WORD_CHAIN_SQL = _PAIRS_SQL + "SELECT * FROM e"

_RANKED_SQL = _PAIRS_SQL + """,
rk AS (SELECT src, CAST(row_number() OVER (PARTITION BY src ORDER BY probability DESC, dst) AS INTEGER) AS rank,
              dst, probability FROM e),
seeds AS (SELECT src AS word, CAST(row_number() OVER (ORDER BY sum(n) DESC, src) - 1 AS INTEGER) AS seed_no
          FROM e GROUP BY src ORDER BY sum(n) DESC, src LIMIT 10)
"""

TOP_SUCCESSORS_SQL = _RANKED_SQL + "SELECT * FROM rk WHERE rank <= 5"

CONTINUATION_TREE_SQL = _RANKED_SQL + """
SELECT a.src AS seed, a.rank AS rank1, a.dst AS word1, b.rank AS rank2, b.dst AS word2,
       a.probability * b.probability AS probability
FROM rk a JOIN seeds s ON a.src = s.word JOIN rk b ON b.src = a.dst
WHERE a.rank <= 5 AND b.rank <= 4
"""

GREEDY_SENTENCES_SQL = "WITH RECURSIVE " + _RANKED_SQL.strip()[len("WITH "):] + """,
walk(seed, step, word) AS (
  SELECT word, 0, word FROM seeds
  UNION ALL
  SELECT w.seed, w.step + 1, r.dst FROM walk w JOIN rk r ON w.word = r.src AND r.rank = 1
  WHERE w.word <> '.' AND w.step < 20)
SELECT seed, CAST(step AS INTEGER) AS step, word FROM walk
"""

GENERATE_TEXT_SQL = "WITH RECURSIVE " + _RANKED_SQL.strip()[len("WITH "):] + """,
rg AS (SELECT src, dst,
              coalesce(lag(h) OVER (PARTITION BY src ORDER BY dst), 0.0) AS lo,
              CASE WHEN row_number() OVER (PARTITION BY src ORDER BY dst DESC) = 1 THEN 2.0 ELSE h END AS hi
       FROM (SELECT src, dst, sum(probability) OVER (PARTITION BY src ORDER BY dst
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h FROM e)),
walk(walk, step, word, dots) AS (
  SELECT seed_no, 0, word, CASE WHEN word = '.' THEN 1 ELSE 0 END FROM seeds
  UNION ALL
  SELECT w.walk, w.step + 1, r.dst, w.dots + CASE WHEN r.dst = '.' THEN 1 ELSE 0 END
  FROM walk w JOIN rg r ON w.word = r.src
   AND r.lo <= ('0x' || substr(md5('42:' || w.walk || ':' || (w.step + 1)), 1, 8))::UBIGINT / 4294967296.0
   AND ('0x' || substr(md5('42:' || w.walk || ':' || (w.step + 1)), 1, 8))::UBIGINT / 4294967296.0 < r.hi
  WHERE w.dots < 3 AND w.step < 100)
SELECT CAST(s.seed_no AS INTEGER) AS walk, s.word AS start, string_agg(w.word, ' ' ORDER BY w.step) AS text
FROM walk w JOIN seeds s ON w.walk = s.seed_no GROUP BY s.seed_no, s.word
"""

SECOND_ORDER_CHAIN_SQL = _SENTENCES_SQL + """,
x AS (SELECT words, len(words) AS k FROM s),
t AS (SELECT words[i + 1] AS src1, words[((i + 1) % k) + 1] AS src2, words[((i + 2) % k) + 1] AS dst
      FROM x, range(0, k) r(i)),
c AS (SELECT src1, src2, dst, count(*) AS n FROM t GROUP BY src1, src2, dst)
SELECT src1, src2, dst, n, n / sum(n) OVER (PARTITION BY src1, src2) AS probability FROM c
"""

ATTRIBUTE_AUTHOR_SQL = _SENTENCES_SQL + """,
x AS (SELECT s.book_id, a.author, words, len(words) AS k FROM s
      JOIN (SELECT DISTINCT book_id, author FROM book_lines) a USING (book_id)),
pr AS (SELECT book_id, author, words[i + 1] AS src, words[((i + 1) % k) + 1] AS dst FROM x, range(0, k) r(i)),
bp AS (SELECT book_id, author, src, dst, count(*) AS n FROM pr GROUP BY ALL),
v AS (SELECT count(*) AS V FROM (SELECT src FROM bp UNION SELECT dst FROM bp)),
au AS (SELECT DISTINCT author AS cand FROM bp),
occ AS (SELECT b.book_id, b.author AS own, au.cand, b.src, b.dst, b.n FROM bp b, au),
cnt AS (SELECT o.book_id, o.cand, o.n,
               (SELECT coalesce(sum(n), 0) FROM bp q WHERE q.author = o.cand AND q.book_id <> o.book_id
                  AND q.src = o.src AND q.dst = o.dst) AS c,
               (SELECT coalesce(sum(n), 0) FROM bp q WHERE q.author = o.cand AND q.book_id <> o.book_id
                  AND q.src = o.src) AS t
        FROM occ o),
sc AS (SELECT book_id, cand AS author, sum(n * ln((c + 1.0) / (t + v.V))) / sum(n) AS score FROM cnt, v GROUP BY ALL)
SELECT book_id, author, score,
       CAST(row_number() OVER (PARTITION BY book_id ORDER BY score DESC, author) AS INTEGER) AS rank FROM sc
"""

SMOOTHED_TRANSITIONS_SQL = _PAIRS_SQL + """,
v AS (SELECT count(DISTINCT w) AS V FROM (SELECT unnest(words) AS w FROM s)),
t AS (SELECT src, sum(n) AS total FROM c GROUP BY src)
SELECT c.src, c.dst, c.n, (c.n + 1.0) / (t.total + v.V) AS smoothed, 1.0 / (t.total + v.V) AS unseen
FROM c JOIN t USING (src), v
"""

COMPARE_CHAIN_ORDERS_SQL = _SENTENCES_SQL + """,
sized AS (SELECT book_id, words, len(words) AS k,
             ('0x' || substr(md5('42:' || book_id || ':' || sentence_no), 1, 8))::UBIGINT / 4294967296.0 >= 0.7 AS held FROM s),
t AS (SELECT book_id, held, o AS "order", [words[((i + j) % k) + 1] for j in range(0, o)] AS state, words[((i + o) % k) + 1] AS dst
      FROM sized, range(0, k) r(i), range(1, 3) q(o)),
learnt AS (SELECT "order", state, dst, count(*) AS c FROM t WHERE NOT held GROUP BY ALL),
ranked AS (SELECT *, sum(c) OVER (PARTITION BY "order", state) AS total,
             row_number() OVER (PARTITION BY "order", state ORDER BY c DESC, dst) AS r FROM learnt),
a AS (SELECT DISTINCT "order", state, total FROM ranked),
v AS (SELECT count(DISTINCT w) AS V FROM (SELECT unnest(words) AS w FROM s))
SELECT t.book_id, t."order", count(*) AS tested, count(*) FILTER (ranked.r = 1) AS hits, count(*) FILTER (ranked.r = 1) / count(*) AS hit_rate,
       avg(ln((coalesce(ranked.c, 0) + 1.0) / (coalesce(a.total, 0) + v.V))) AS score
FROM t LEFT JOIN ranked ON ranked."order" = t."order" AND ranked.state = t.state AND ranked.dst = t.dst
LEFT JOIN a ON a."order" = t."order" AND a.state = t.state, v
WHERE t.held GROUP BY t.book_id, t."order"
"""
