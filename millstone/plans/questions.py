"""Duplicate-question jobs: validation, normalisation, weights, vectors, matching.

Every job starts from the labelled pairs (``question_pairs``) and, for
matching, the unlabelled test pairs (``question_tests``).  Word vectors
are a table (word, vector); by default they are learned
from the pair corpus, and any other table of the same shape can be
passed instead.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.functions.hashing import hash_unit
from millstone.functions.text import normalize_text
from millstone.operators import groups, models, neighbours, networks, pairs
from millstone.operators.word_vectors import fit_word_vectors
from millstone.session import load_table, work_dir

DIM = 3


def labelled_pairs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return pairs.validate_pairs(load_table(spark, folder, "question_pairs"))


def load_question_pairs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid pairs unchanged; rejected rows are written to a quarantine with a reason."""
    valid, quarantine = labelled_pairs(spark, folder)
    path = out_dir or work_dir(spark, "question_pairs_quarantine")
    quarantine.write.parquet(path)
    return valid


def duplicate_question_groups(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Questions that one answer serves: ids that chains of duplicate pairs connect.

    ``contradictions`` counts the pairs labelled as different although both
    questions are in the group; these pairs are written out for review.
    """
    valid, _ = labelled_pairs(spark, folder)
    ids = valid.select(F.explode(F.array("qid1", "qid2")).alias("qid")).distinct()
    linked = groups.connected_ids(spark, valid.where("is_duplicate = 1").select(F.col("qid1").alias("a"), F.col("qid2").alias("b")))
    members = (ids.join(linked.withColumnRenamed("id", "qid"), "qid", "left")
               .select("qid", F.coalesce("group_id", "qid").alias("group_id")).checkpoint())
    side = [members.select(F.col("qid").alias(f"qid{i}"), F.col("group_id").alias(f"_group{i}")) for i in (1, 2)]
    against = valid.where("is_duplicate = 0").join(side[0], "qid1").join(side[1], "qid2").where("_group1 = _group2")
    path = out_dir or work_dir(spark, "contradicting_pairs")
    against.select(F.col("_group1").alias("group_id"), *valid.columns).write.parquet(path)
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    wrong = spark.read.parquet(path).groupBy("group_id").agg(F.countDistinct("id").alias("contradictions"))
    return (members.join(sizes, "group_id").join(wrong, "group_id", "left")
            .select("qid", "group_id", "group_size", F.coalesce("contradictions", F.lit(0)).alias("contradictions")))


def normalized_sides(spark: SparkSession, folder: str) -> DataFrame:
    """(id, side, text, words, is_duplicate) for both sides of every valid pair."""
    valid, _ = labelled_pairs(spark, folder)
    s = pairs.sides(valid, extra=("is_duplicate",))
    return s.select("id", F.col("side").cast("int").alias("side"), "is_duplicate",
                    normalize_text(F.col("question")).alias("text")).withColumn(
        "words", pairs.units(F.col("text"), "word"))


def normalize_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised text of both sides of every valid pair."""
    return normalized_sides(spark, folder).select("id", "side", "text")


def question_pair_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of every valid pair, raw text, duplicates kept."""
    valid, _ = labelled_pairs(spark, folder)
    return valid.select("id", F.inline(F.array(
        F.struct(F.lit(1).alias("side"), F.col("qid1").alias("qid"), F.col("question1").alias("question")),
        F.struct(F.lit(2).alias("side"), F.col("qid2").alias("qid"), F.col("question2").alias("question")))))


def rarity(spark: SparkSession, folder: str, eps: float = 10000.0, min_count: int = 1,
           unit: str = "word") -> DataFrame:
    docs = normalized_sides(spark, folder)
    if unit != "word":
        docs = docs.withColumn("words", pairs.units(F.col("text"), unit))
    return pairs.rarity_weights(docs, "words", eps, min_count)


def question_rarity_weights(spark: SparkSession, folder: str, eps: float = 10000.0,
                            min_count: int = 1, unit: str = "word") -> DataFrame:
    """Corpus count and weight 1 / (count + eps) of every word of the pair corpus."""
    return rarity(spark, folder, eps, min_count, unit)


def test_sides(spark: SparkSession, folder: str) -> DataFrame:
    """(test_id, side, text, words) of every test question with text."""
    tests = load_table(spark, folder, "question_tests")
    s = pairs.sides(tests, key="test_id").where(F.col("question").isNotNull())
    return s.select("test_id", F.col("side").cast("int").alias("side"),
                    normalize_text(F.col("question")).alias("text")).withColumn(
        "words", pairs.units(F.col("text"), "word"))


def question_token_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rarity weight of every word occurrence of the test questions."""
    return pairs.token_weights(test_sides(spark, folder), rarity(spark, folder), ["test_id", "side"])


def _by_pair(per_side: DataFrame, cols: list[str]) -> DataFrame:
    """Pivot (id, side, cols...) into one row per id with cols_1 and cols_2."""
    return per_side.groupBy("id").agg(*[
        F.first(F.when(F.col("side") == s, F.col(c)), ignorenulls=True).alias(f"{c}_{s}")
        for c in cols for s in (1, 2)])


def weight_gaps(docs: DataFrame, weights: DataFrame) -> DataFrame:
    totals = pairs.weight_totals(docs, weights, ["id", "side"])
    wide = _by_pair(totals, ["total", "mean"])
    return wide.select("id", F.abs(F.col("total_1") - F.col("total_2")).alias("sum_gap"),
                       F.abs(F.col("mean_1") - F.col("mean_2")).alias("mean_gap"))


def pair_weight_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute gaps between the sides' summed and mean word rarity weights."""
    docs = normalized_sides(spark, folder)
    labels = docs.where("side = 1").select("id", "is_duplicate")
    return weight_gaps(docs, rarity(spark, folder)).join(labels, "id")


def pair_jaccard(spark: SparkSession, folder: str, unit: str = "word") -> DataFrame:
    """Jaccard similarity of the two questions' distinct words (or characters)."""
    valid, _ = labelled_pairs(spark, folder)
    a = pairs.units(normalize_text(F.col("question1")), unit)
    b = pairs.units(normalize_text(F.col("question2")), unit)
    return valid.select("id", pairs.jaccard(a, b).alias("jaccard"), "is_duplicate")


def question_tfidf_augmented(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented tf times ln(N / df) for every word of every pair side."""
    return pairs.augmented_tfidf(normalized_sides(spark, folder), ["id", "side"])


def fit_question_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """3-dimensional word vectors learned from both sides of every valid pair."""
    return fit_word_vectors(normalized_sides(spark, folder))


def _vectors(spark, folder, vectors):
    return vectors if vectors is not None else fit_question_word_vectors(spark, folder)


def question_embeddings(spark: SparkSession, folder: str, vectors: DataFrame | None = None) -> DataFrame:
    """Sum and mean word vector of every valid pair side."""
    docs = normalized_sides(spark, folder)
    return pairs.embed(docs, _vectors(spark, folder, vectors), ["id", "side"], dim=DIM)


def question_signature(spark: SparkSession, folder: str, vectors: DataFrame | None = None,
                       divisor: float | None = None) -> DataFrame:
    """Squared norm and cosine with the all-ones vector of each mean question vector."""
    emb = question_embeddings(spark, folder, vectors)
    sq, ones = pairs.signature(F.col("mean_vec"), divisor, DIM)
    return emb.select("id", "side", sq.alias("sq_norm"), ones.alias("ones_cos"))


def pair_features(spark: SparkSession, folder: str, vectors: DataFrame | None = None) -> DataFrame:
    """The eleven pair features a..k and the label, one row per valid pair.

    a, b: weight gaps; c-f: cosine / squared Euclidean distance of sum and
    mean vectors; g: word Jaccard; h-k: the same as c-f with vectors
    weighted by word rarity (the weighted mean still divides by word count).
    """
    docs = normalized_sides(spark, folder).cache()
    weights = pairs.rarity_weights(docs, "words")
    vecs = _vectors(spark, folder, vectors)
    plain = pairs.embed(docs, vecs, ["id", "side"], dim=DIM)
    weighted = pairs.embed(docs, vecs, ["id", "side"], dim=DIM, weights=weights).select(
        "id", "side", F.col("sum_vec").alias("wsum_vec"), F.col("mean_vec").alias("wmean_vec"))
    per_side = (docs.select("id", "side", "words", "is_duplicate")
                .join(plain, ["id", "side"]).join(weighted, ["id", "side"]))
    wide = _by_pair(per_side, ["words", "sum_vec", "mean_vec", "wsum_vec", "wmean_vec", "is_duplicate"])
    gaps = weight_gaps(docs, weights)
    v = lambda c, s: F.col(f"{c}_{s}")
    return wide.join(gaps, "id").select(
        "id", F.col("sum_gap").alias("a"), F.col("mean_gap").alias("b"),
        pairs.cosine_distance(v("sum_vec", 1), v("sum_vec", 2)).alias("c"),
        pairs.sq_euclidean(v("sum_vec", 1), v("sum_vec", 2)).alias("d"),
        pairs.cosine_distance(v("mean_vec", 1), v("mean_vec", 2)).alias("e"),
        pairs.sq_euclidean(v("mean_vec", 1), v("mean_vec", 2)).alias("f"),
        pairs.jaccard(v("words", 1), v("words", 2)).alias("g"),
        pairs.cosine_distance(v("wsum_vec", 1), v("wsum_vec", 2)).alias("h"),
        pairs.sq_euclidean(v("wsum_vec", 1), v("wsum_vec", 2)).alias("i"),
        pairs.cosine_distance(v("wmean_vec", 1), v("wmean_vec", 2)).alias("j"),
        pairs.sq_euclidean(v("wmean_vec", 1), v("wmean_vec", 2)).alias("k"),
        F.col("is_duplicate_1").cast("int").alias("label"))


def _weighted_features(docs: DataFrame, weights: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """(key, h, g) as in ``pair_features`` for both sides (key, side, words) of each pair; one side alone gives nulls."""
    summed = pairs.embed(docs, vectors, [key, "side"], dim=pairs.vector_length(vectors), weights=weights).select(key, "side", F.col("sum_vec").alias("v"))
    side = lambda c, s: F.any_value(F.when(F.col("side") == s, F.col(c)), ignoreNulls=True)
    wide = docs.select(key, "side", "words").join(summed, [key, "side"]).groupBy(key).agg(
        *[side(c, s).alias(f"{c}{s}") for c in ("v", "words") for s in (1, 2)])
    both = F.col("v1").isNotNull() & F.col("v2").isNotNull()
    return wide.select(key, F.when(both, pairs.cosine_distance(F.col("v1"), F.col("v2"))).alias("h"),
                       F.when(both, pairs.jaccard(F.col("words1"), F.col("words2"))).alias("g"))


def predict_question_duplicates(spark: SparkSession, folder: str, vectors: DataFrame | None = None) -> DataFrame:
    """For every unlabelled pair whether both questions ask the same, by a forest that learns from all labelled pairs.

    The features are the cosine of the rarity-weighted sums of word vectors and
    the Jaccard similarity of the words.  A pair with a missing or blank
    question gets nulls.  Labelled pairs of one kind only give that answer.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    docs, vecs = normalized_sides(spark, folder), _vectors(spark, folder, vectors)
    weights = pairs.rarity_weights(docs, "words")
    labels = docs.where("side = 1").select("id", F.col("is_duplicate").cast("double").alias("label"))
    path = work_dir(spark, "duplicate_features")
    _weighted_features(docs, weights, vecs, "id").join(labels, "id").write.parquet(path)
    train = spark.read.parquet(path)
    if train.isEmpty():
        train = spark.createDataFrame([(0, 1.0, 0.0, 0.0)], "id long, h double, g double, label double")
    both = {"ml_attr": {"type": "nominal", "num_vals": 2}}  # the labels there may be only one of
    model = Pipeline(stages=[VectorAssembler(inputCols=["h", "g"], outputCol="features"), models.forest(20, 10, 32)]).fit(
        train.withColumn("label", F.col("label").alias("label", metadata=both)))
    tests = load_table(spark, folder, "question_tests")
    filled = [F.coalesce(F.col(c).rlike(r"\S"), F.lit(False)) for c in ("question1", "question2")]
    asked = tests.where(filled[0] & filled[1]).select("test_id")
    features = _weighted_features(test_sides(spark, folder).join(asked, "test_id", "left_semi"), weights, vecs, "test_id")
    scored = model.transform(features).select("test_id", (1 - F.col("h")).alias("cosine"), F.col("g").alias("jaccard"),
                                              vector_to_array("probability")[1].alias("probability"))
    return tests.select("test_id").join(scored, "test_id", "left").withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


FEATURE_SETS = {**{s: [s.lower()] for s in "ABCDEFGHIJK"},
                "L": ["h", "g"], "M": ["i", "g"], "N": ["j", "g"], "O": ["k", "g"]}


def duplicate_pair_classifier(spark: SparkSession, folder: str, vectors: DataFrame | None = None,
                              sets: dict | None = None, parallelism: int = 8) -> DataFrame:
    """Accuracy and test confusion counts of four classifiers on each feature set.

    The feature table is written once, so that the many small jobs of the
    solvers don't carry the plan behind it; each set selects its columns, drops rows whose first feature is NaN or negative, and splits
    on hash_unit('1234:<id>') (test share 0.3).  Networks take their starting
    weights from a part of the training rows and are then fitted to all of them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    sets = sets or FEATURE_SETS
    path = work_dir(spark, "pair_features")
    drawn = lambda seed: hash_unit(F.lit(f"{seed}:"), F.col("id").cast("string"))
    pair_features(spark, folder, vectors).withColumn("_test", drawn(1234) >= 0.7).hint("rebalance").write.parquet(path)
    feats = spark.read.parquet(path).withColumn("_order", drawn(4321))
    fits = {"naive_bayes": lambda rows, n: models.naive_bayes().fit(rows),
            "logistic": lambda rows, n: models.logistic().fit(rows),
            "neural_net": lambda rows, n: networks.fit_network(rows, [n, 4, 5, 2], "_order"),
            "forest": lambda rows, n: models.forest(20, 10, 32).fit(rows)}

    def run(task):
        set_name, model_name = task
        cols = sets[set_name]
        data = models.usable_features(feats, cols[0]).withColumn("label", F.col("label").cast("double"))
        train, test = data.where(~F.col("_test")), data.where("_test")
        # Features differ in size by orders of magnitude, which gradient methods can't take.
        scaled = model_name in ("logistic", "neural_net")
        stages = [VectorAssembler(inputCols=cols, outputCol="_raw" if scaled else "features")]
        if scaled:
            stages.append(StandardScaler(inputCol="_raw", outputCol="features", withMean=False))
        prepare = Pipeline(stages=stages).fit(train)
        model = fits[model_name](prepare.transform(train), len(cols))
        return model.transform(prepare.transform(test)).select(
            F.lit(set_name).alias("feature_set"), F.lit(model_name).alias("model"),
            F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))

    tasks = [(s, m) for s in sets for m in ("naive_bayes", "logistic", "neural_net", "forest")]
    scored = models.run_parallel(run, tasks, parallelism)
    allp = scored[0]
    for s in scored[1:]:
        allp = allp.unionByName(s)
    counts = allp.groupBy("feature_set", "model").agg(
        F.count(F.when((F.col("label") == 0) & (F.col("prediction") == 0), 1)).alias("tn"),
        F.count(F.when((F.col("label") == 0) & (F.col("prediction") == 1), 1)).alias("fp"),
        F.count(F.when((F.col("label") == 1) & (F.col("prediction") == 0), 1)).alias("fn"),
        F.count(F.when((F.col("label") == 1) & (F.col("prediction") == 1), 1)).alias("tp"))
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return counts.select("feature_set", "model", ((F.col("tn") + F.col("tp")) / total).alias("accuracy"),
                         "tn", "fp", "fn", "tp")


# ------------------------------------------------------------ matching

def nearest_texts(spark: SparkSession, folder: str, vectors: DataFrame, k: int) -> DataFrame:
    """The k nearest index texts of every test question side, by cosine distance.

    Index: distinct normalised texts of both sides of valid pairs; ties go to
    the smaller text.  Word vectors may have any length; long ones are searched
    approximately (see ``operators.neighbours``).  Returns (test_id, side,
    query, rank, match, distance); a query with no candidate gets rank 1 and a
    null match.
    """
    dim = pairs.vector_length(vectors)
    index = normalized_sides(spark, folder).select("text", "words").dropDuplicates(["text"])
    index = pairs.embed(index, vectors, ["text"], dim=dim).select(F.col("text").alias("row"), F.col("mean_vec").alias("v"))
    queries = test_sides(spark, folder)
    queries = queries.select("test_id", "side", F.col("text").alias("query")).join(
        pairs.embed(queries, vectors, ["test_id", "side"], dim=dim).select("test_id", "side", F.col("mean_vec").alias("v")), ["test_id", "side"])
    return neighbours.nearest_by_angle(spark, queries, index, k).select(
        "test_id", "side", "query", F.col("rank").cast("int").alias("rank"), F.col("row").alias("match"), "distance")


def match_test_questions(spark: SparkSession, folder: str, vectors: DataFrame | None = None,
                         threshold: float = 5e-5, out_dir: str | None = None) -> DataFrame:
    """Nearest known question of every test question side; flag near-identical ones.

    Matches are written as comma-separated text and the written folder is
    read back.
    """
    near = nearest_texts(spark, folder, _vectors(spark, folder, vectors), 1)
    out = near.select("test_id", "side", "query", "match", "distance",
                      F.when(F.col("distance") < threshold, 1).otherwise(0).alias("flag"))
    path = out_dir or work_dir(spark, "question_matches")
    csv = {"header": True, "multiLine": True, "escape": '"'}
    (out.write.options(**csv)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    schema = "test_id long, side int, query string, match string, distance double, flag int"
    return spark.read.schema(schema).options(**csv).csv(path)


def nearest_questions_approx(spark: SparkSession, folder: str, vectors: DataFrame | None = None,
                             k: int = 3) -> DataFrame:
    """The 3 nearest known questions of every test question side, exact in fact."""
    near = nearest_texts(spark, folder, _vectors(spark, folder, vectors), k)
    return near.select("test_id", "side", "rank", "match", "distance")


# ------------------------------------------------------------ reference SQL

_NORM = (r"array_to_string(list_transform(string_split(regexp_replace({x}, '[^\s\p{{L}}\p{{N}}_]', '', 'g'), ''), "
         r"lambda c: CASE WHEN unicode(c) > 127 THEN CAST(unicode(c) AS VARCHAR) ELSE lower(c) END), '')")
_WORDS = r"list_filter(regexp_split_to_array({x}, '\s+'), lambda w: w <> '')"

_VALID_SQL = r"""
WITH v AS (SELECT * FROM question_pairs
           WHERE question1 IS NOT NULL AND regexp_matches(question1, '\S')
             AND question2 IS NOT NULL AND regexp_matches(question2, '\S') AND is_duplicate IN (0, 1)),
sd AS (SELECT id, 1 AS side, qid1 AS qid, question1 AS question, is_duplicate FROM v
       UNION ALL SELECT id, 2, qid2, question2, is_duplicate FROM v),
nt AS (SELECT id, side, is_duplicate, """ + _NORM.format(x="question") + """ AS text FROM sd),
nw AS (SELECT *, """ + _WORDS.format(x="text") + """ AS words FROM nt),
rw AS (SELECT token, count(*) AS count, 1.0 / (count(*) + 10000) AS weight
       FROM (SELECT unnest(words) AS token FROM nw) GROUP BY token)
"""

LOAD_QUESTION_PAIRS_SQL = _VALID_SQL + "SELECT * FROM v"
NORMALIZE_QUESTIONS_SQL = _VALID_SQL + "SELECT id, side, text FROM nt"
QUESTION_PAIR_CORPUS_SQL = _VALID_SQL + "SELECT id, side, qid, question FROM sd"
QUESTION_RARITY_WEIGHTS_SQL = _VALID_SQL + "SELECT * FROM rw"

QUESTION_TOKEN_WEIGHTS_SQL = _VALID_SQL + """,
ts AS (SELECT test_id, 1 AS side, question1 AS q FROM question_tests WHERE question1 IS NOT NULL
       UNION ALL SELECT test_id, 2, question2 FROM question_tests WHERE question2 IS NOT NULL),
tw AS (SELECT test_id, side, """ + _WORDS.format(x=_NORM.format(x="q")) + """ AS words FROM ts),
occ AS (SELECT test_id, side, CAST(i - 1 AS INTEGER) AS pos, words[i] AS token FROM tw, range(1, len(words) + 1) r(i))
SELECT occ.test_id, occ.side, occ.pos, occ.token, rw.weight FROM occ JOIN rw USING (token)
"""

PAIR_WEIGHT_GAP_SQL = _VALID_SQL + """,
tot AS (SELECT n.id, n.side, n.is_duplicate, len(n.words) AS nw,
               coalesce((SELECT sum(rw.weight) FROM (SELECT unnest(n.words) AS token) u JOIN rw USING (token)), 0.0) AS total
        FROM nw n),
m AS (SELECT *, CASE WHEN nw > 0 THEN total / nw ELSE 0.0 END AS mean FROM tot)
SELECT a.id, abs(a.total - b.total) AS sum_gap, abs(a.mean - b.mean) AS mean_gap, a.is_duplicate
FROM m a JOIN m b ON a.id = b.id AND a.side = 1 AND b.side = 2
"""

PAIR_JACCARD_SQL = _VALID_SQL + """,
ws AS (SELECT a.id, a.is_duplicate, list_distinct(a.words) AS x, list_distinct(b.words) AS y
       FROM nw a JOIN nw b ON a.id = b.id AND a.side = 1 AND b.side = 2)
SELECT id, CASE WHEN len(list_distinct(x || y)) = 0 THEN 0.0
                ELSE len(list_intersect(x, y)) / len(list_distinct(x || y)) END AS jaccard, is_duplicate
FROM ws
"""

QUESTION_TFIDF_AUGMENTED_SQL = _VALID_SQL + """,
c AS (SELECT id, side, w AS word, count(*) AS cnt FROM (SELECT id, side, unnest(words) AS w FROM nw) GROUP BY ALL),
mx AS (SELECT id, side, max(cnt) AS mc FROM c GROUP BY ALL),
df AS (SELECT word, count(*) AS d FROM c GROUP BY word),
n AS (SELECT count(*) AS N FROM nw)
SELECT c.id, c.side, c.word, (0.5 + 0.5 * c.cnt / mx.mc) * ln(n.N / df.d) AS weight
FROM c JOIN mx USING (id, side) JOIN df USING (word), n
"""

DUPLICATE_QUESTION_GROUPS_SQL = r"""
WITH RECURSIVE v AS (SELECT * FROM question_pairs WHERE regexp_matches(question1, '\S') AND regexp_matches(question2, '\S')
                     AND is_duplicate IN (0, 1)),
ids AS (SELECT qid1 AS qid FROM v UNION SELECT qid2 FROM v),
l AS (SELECT qid1 AS a, qid2 AS b FROM v WHERE is_duplicate = 1 UNION SELECT qid2, qid1 FROM v WHERE is_duplicate = 1),
r(qid, seen) AS (SELECT qid, qid FROM ids UNION SELECT r.qid, l.b FROM r JOIN l ON l.a = r.seen),
g AS (SELECT qid, min(seen) AS group_id, count(*) AS group_size FROM r GROUP BY qid),
c AS (SELECT x.group_id, count(DISTINCT v.id) AS n FROM v JOIN g x ON x.qid = qid1 JOIN g y ON y.qid = qid2
      WHERE is_duplicate = 0 AND x.group_id = y.group_id GROUP BY x.group_id)
SELECT qid, group_id, group_size, coalesce(n, 0) AS contradictions FROM g LEFT JOIN c USING (group_id)
"""
