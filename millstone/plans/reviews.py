"""Review jobs: cleaning, splits, term weights, sentiment and model selection."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.functions.hashing import hash_unit
from millstone.operators import clustering, metrics, models
from millstone.operators import reviews as ops
from millstone.session import load_table, work_dir
from millstone.sources.delimited import read_numeric_csv, read_numeric_json, write_delimited, write_report

NUMERIC_COLS = ["score", "helpfulness_numerator", "helpfulness_denominator"]


def raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "reviews")


def cleaned(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return ops.clean_reviews(raw_reviews(spark, folder))


def clean_reviews(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid, labelled, tokenised reviews; writes score and tokens as TSV and a quarantine."""
    clean, quarantine = cleaned(spark, folder)
    path = out_dir or work_dir(spark, "clean_reviews")
    clean = clean.cache()
    write_delimited(clean.select("score", "tokens"), f"{path}/reviews_tsv", sep="\t", header=False)
    quarantine.write.parquet(f"{path}/quarantine")
    return clean


def review_hash_split(spark: SparkSession, folder: str, seed: int = 42, train: float = 0.8) -> DataFrame:
    """Deterministic train/test part of every review id by a hash of the id."""
    ids = raw_reviews(spark, folder).select("review_id").distinct()
    u = hash_unit(F.lit(f"{seed}:"), F.col("review_id").cast("string"))
    return ids.select("review_id", F.when(u < train, "train").otherwise("test").alias("part"))


def review_sample(spark: SparkSession, folder: str, seed: int = 7, fraction: float = 0.3) -> DataFrame:
    """Reproducible Bernoulli sample of review ids (a smaller fraction gives a subset)."""
    ids = raw_reviews(spark, folder).select("review_id").distinct()
    u = hash_unit(F.lit(f"{seed}:sample:"), F.col("review_id").cast("string"))
    return ids.where(u < fraction)


def review_tfidf(spark: SparkSession, folder: str, min_doc_freq: int = 50) -> DataFrame:
    """Exact-vocabulary TF-IDF in long form; terms in fewer than 50 reviews weigh 0."""
    return ops.tfidf(cleaned(spark, folder)[0], min_doc_freq=min_doc_freq)


def review_tfidf_unit(spark: SparkSession, folder: str, min_df: int = 5) -> DataFrame:
    """Smoothed-idf-plus-one TF-IDF over frequent tokens of 2+ characters, unit length."""
    return ops.tfidf_unit(cleaned(spark, folder)[0], min_df=min_df)


def review_hashed_counts(spark: SparkSession, folder: str, buckets: int = 1 << 20) -> DataFrame:
    """Term counts of each review folded into 2^20 hashed buckets."""
    return ops.hashed_counts(cleaned(spark, folder)[0], buckets=buckets)


def sentiment_pipeline(min_doc_freq: int = 50) -> Pipeline:
    """Count vectoriser, IDF and naive Bayes on the column ``terms``."""
    return Pipeline(stages=[
        CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=(1 << 31) - 1,
                        minDF=float(min_doc_freq)),  # rarer terms would weigh 0
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        NaiveBayes(smoothing=1.0, modelType="multinomial")])


def product_sentiment(spark: SparkSession, folder: str, min_doc_freq: int = 50) -> DataFrame:
    """Share of positive reviews per product; reviews with a text but no usable score are judged by the sentiment model.

    The model learns from all rated reviews.  If these are of one kind, or no
    term is frequent enough to learn from, the more frequent kind is predicted.
    """
    raw = raw_reviews(spark, folder).distinct()
    terms = lambda df: df.withColumn("terms", F.filter(F.split("tokens", " "), lambda t: t != ""))
    products = raw.select("review_id", "product_id").dropDuplicates(["review_id"])
    rated = terms(ops.clean_reviews(raw)[0]).select("review_id", "terms", F.col("label").cast("double").alias("label")).cache()
    unrated = terms(ops.unrated_reviews(raw)).select("review_id", "terms")
    kinds = {r.label: r["count"] for r in rated.groupBy("label").count().collect()}
    frequent = rated.select("review_id", F.explode(F.array_distinct("terms")).alias("t")).groupBy("t").count().where(F.col("count") >= min_doc_freq)
    if len(kinds) == 2 and not frequent.isEmpty():
        judged = sentiment_pipeline(min_doc_freq).fit(rated).transform(unrated).select("review_id", "prediction")
    else:
        judged = unrated.select("review_id", F.lit(max(kinds, key=lambda k: (kinds[k], -k), default=0.0)).alias("prediction"))
    both = (rated.select("review_id", F.col("label").alias("positive"), F.lit(True).alias("has_score"))
            .unionByName(judged.select("review_id", F.col("prediction").alias("positive"), F.lit(False).alias("has_score"))))
    count = lambda *c: F.count_if(F.expr(" AND ".join(c)))
    return both.join(products, "review_id").groupBy("product_id").agg(
        count("has_score").alias("rated"), count("has_score", "positive = 1").alias("rated_positive"),
        count("NOT has_score").alias("unrated"), count("NOT has_score", "positive = 1").alias("unrated_positive"),
        (count("positive = 1") / F.count(F.lit(1))).alias("positive_share"))


def classify_reviews(spark: SparkSession, folder: str, min_doc_freq: int = 50,
                     out_dir: str | None = None) -> DataFrame:
    """Sentiment job: TF-IDF fitted on the 70% training split, naive Bayes, confusion per split.

    Count vectoriser, IDF and naive Bayes form one pipeline fitted on
    training rows only; the cleaned reviews are written as TSV and the
    accuracy per split as a one-file report.
    """
    path = out_dir or work_dir(spark, "classify_reviews")
    clean = clean_reviews(spark, folder, out_dir=f"{path}/clean")
    docs = clean.select(
        "review_id", "label", F.filter(F.split("tokens", " "), lambda t: t != "").alias("terms"),
        F.when(hash_unit(F.lit("42:"), F.col("review_id").cast("string")) < 0.7, "train")
        .otherwise("test").alias("split")).withColumn("label", F.col("label").cast("double"))
    model = sentiment_pipeline(min_doc_freq).fit(docs.where(F.col("split") == "train"))
    scored = model.transform(docs).select("split", "label", "prediction").cache()
    write_report(metrics.accuracy(scored, by=["split"]), f"{path}/accuracy")
    return metrics.confusion(scored, by=["split"]).select("split", "label", "prediction", "n")


def review_numeric(spark: SparkSession, path: str, cols: list[str] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """Numeric columns of a review export, the reader picked by file suffix."""
    cols = cols or NUMERIC_COLS
    if path.rstrip("/").endswith(".csv"):
        return read_numeric_csv(spark, path, cols, keep)
    if path.rstrip("/").endswith(".json"):
        return read_numeric_json(spark, path, cols, keep)
    raise ValueError(f"source must end in .csv or .json: {path}")


REGRESSORS = {
    "lasso": lambda it: models.least_squares(intercept=True, max_iter=it, reg=0.01, elastic=1.0),
    "linear": lambda it: models.least_squares(intercept=True, max_iter=it, reg=0.0),
    "ridge": lambda it: models.least_squares(intercept=True, max_iter=it, reg=0.01, elastic=0.0),
}


def select_regressor(rows: DataFrame, label: str, features: list[str], key: str,
                     out_dir: str) -> DataFrame:
    """Lasso, linear or ridge by RMSE on a 30% sample (80/20), then refit the winner.

    Lasso or linear must be strictly best, else ridge wins.  The winner is
    refitted with 1000 iterations on an 80% split of all rows and scored on
    the rest; the model is saved and a one-line report written.
    """
    u_sample = hash_unit(F.lit("7:sample:"), F.col(key).cast("string"))
    u_split = hash_unit(F.lit("42:"), F.col(key).cast("string"))
    data = VectorAssembler(inputCols=features, outputCol="features").transform(
        rows.withColumn("label", F.col(label)).withColumn("_u", u_split).withColumn("_s", u_sample)).cache()
    sample = data.where(F.col("_s") < 0.3)
    evaluator = RegressionEvaluator(metricName="rmse")
    rmse = {}
    for name, make in REGRESSORS.items():
        fit = make(100).fit(sample.where(F.col("_u") < 0.8))
        rmse[name] = evaluator.evaluate(fit.transform(sample.where(F.col("_u") >= 0.8)))
    if rmse["lasso"] < rmse["linear"] and rmse["lasso"] < rmse["ridge"]:
        winner = "lasso"
    elif rmse["linear"] < rmse["lasso"] and rmse["linear"] < rmse["ridge"]:
        winner = "linear"
    else:
        winner = "ridge"
    final = REGRESSORS[winner](1000).fit(data.where(F.col("_u") < 0.8))
    test_rmse = evaluator.evaluate(final.transform(data.where(F.col("_u") >= 0.8)))
    final.write().save(f"{out_dir}/model")
    spark = rows.sparkSession
    result = spark.createDataFrame(
        [(rmse["lasso"], rmse["linear"], rmse["ridge"], winner, test_rmse)],
        "rmse_lasso double, rmse_linear double, rmse_ridge double, model string, test_rmse double")
    write_report(result, f"{out_dir}/report")
    return result


def auto_model(spark: SparkSession, source: str, task: str, cols: list[str], key: str | None = "review_id",
               out_dir: str | None = None, max_k: int = 30, restarts: int = 10) -> DataFrame:
    """Pick the reader by suffix and the method by task; fit, save the model, write a report.

    classification: first column is the label, naive Bayes on an 80/20
    split, accuracy; the report also holds the confusion counts.
    regression: as ``select_regressor``, test RMSE.  clustering: all columns
    are features, k at the elbow of a 30% sample's cost curve, cost on all
    rows.  ``key`` names the column whose hash decides splits and samples;
    None takes each row's place in the file.  ``rows`` counts the rows whose
    columns are all numbers.  Bad arguments raise before data is read.
    """
    if task not in ("classification", "regression", "clustering"):
        raise ValueError(f"task must be classification, regression or clustering, not {task!r}")
    if not (source.rstrip("/").endswith(".csv") or source.rstrip("/").endswith(".json")):
        raise ValueError(f"source must end in .csv or .json: {source}")
    if not cols:
        raise ValueError("name at least one column")
    rows = review_numeric(spark, source, cols, keep=[key] if key else None)
    if not key:
        key = "row_in_file"
        rows = rows.withColumn(key, F.monotonically_increasing_id())
    rows = rows.cache()
    n, lowest = rows.agg(F.count(F.lit(1)), F.min(F.array_min(F.array(*(cols[1:] or cols))))).first()
    path = out_dir or work_dir(spark, f"auto_model_{task}")
    result = lambda method, k, metric, value: spark.createDataFrame(
        [(task, method, k, metric, value, n)],
        "task string, method string, k int, metric_name string, metric_value double, rows bigint")
    if task == "regression":
        res = select_regressor(rows, cols[0], cols[1:], key, path + "/fit").first()
        out = result(res["model"], None, "rmse", res["test_rmse"])
        write_report(out, f"{path}/report")
    elif task == "classification":
        u = hash_unit(F.lit("42:"), F.col(key).cast("string"))
        # Any number can be a label; one that only occurs in the test rows counts as missed.
        # Multinomial counts cannot be negative.
        pipe = Pipeline(stages=[StringIndexer(inputCol=cols[0], outputCol="class_index", handleInvalid="keep"),
                                VectorAssembler(inputCols=cols[1:], outputCol="feature_vector"),
                                NaiveBayes(labelCol="class_index", featuresCol="feature_vector", smoothing=1.0,
                                           modelType="gaussian" if lowest < 0 else "multinomial")])
        model = pipe.fit(rows.where(u < 0.8))
        model.write().save(f"{path}/model")
        scored = model.transform(rows.where(u >= 0.8)).cache()
        out = result("naive_bayes", None, "accuracy", metrics.accuracy(scored, "class_index").first()["accuracy"])
        names = F.lit([float(v) for v in model.stages[0].labels])
        counts = scored.groupBy(F.col(cols[0]).alias("label"), F.get(names, F.col("prediction").cast("int")).alias("predicted")).count()
        line = lambda df: df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("line"))
        write_report(line(out).union(line(counts.select(F.lit("confusion"), "label", "predicted", "count"))), f"{path}/report")
        scored.unpersist()
    else:
        u = hash_unit(F.lit("7:sample:"), F.col(key).cast("string"))
        # Restarts run on a summary of the points; the best of each k moves on over all of them until it rests.
        few = len(cols) <= clustering.SUMMARY_COLUMNS
        fit = partial(clustering.fit_kmeans_curve, passes=300) if few else clustering.fit_kmeans_many
        fits = fit(rows.where(u < 0.3), list(range(1, max_k + 1)), cols, restarts=restarts)
        k = clustering.elbow({k: c for k, (_, c) in fits.items()})
        centres, cost = fit(rows, [k], cols, restarts=restarts)[k]
        clustering.save_centres(spark, centres, f"{path}/model")
        out = result("kmeans", k, "cost", cost)
        write_report(out, f"{path}/report")
    rows.unpersist()
    return out


# ------------------------------------------------------------ reference SQL

def _clean_sql() -> str:
    from millstone.functions.text import ENGLISH_STOP_WORDS
    stops = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return r"""
WITH once AS (SELECT DISTINCT * FROM reviews),
v AS (SELECT review_id, CAST(score AS DOUBLE) AS score, CASE WHEN CAST(score AS DOUBLE) > 5 THEN 1 ELSE 0 END AS label,
             array_to_string(list_filter(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]+'),
                                         lambda t: NOT list_contains([""" + stops + r"""], t)), ' ') AS tokens
      FROM once WHERE regexp_full_match(score, '[0-9]+') AND regexp_matches(text, '\S')),
tf AS (SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest(string_split(tokens, ' ')) AS term FROM v)
       WHERE term <> '' GROUP BY ALL),
dfq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS N FROM v)
"""


CLEAN_REVIEWS_SQL = _clean_sql() + "SELECT * FROM v"

REVIEW_TFIDF_SQL = _clean_sql() + """
SELECT review_id, term, tf, df, CASE WHEN df >= 50 THEN tf * ln((N + 1) / (df + 1)) ELSE 0.0 END AS weight
FROM tf JOIN dfq USING (term), n
"""

REVIEW_TFIDF_UNIT_SQL = _clean_sql() + """,
t2 AS (SELECT * FROM tf WHERE length(term) >= 2),
d2 AS (SELECT term, count(*) AS df FROM t2 GROUP BY term HAVING count(*) >= 5),
raw AS (SELECT review_id, term, tf * (ln((N + 1) / (df + 1)) + 1) AS r FROM t2 JOIN d2 USING (term), n)
SELECT review_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY review_id)) AS weight FROM raw
"""

REVIEW_HASH_SPLIT_SQL = """
SELECT DISTINCT review_id,
       CASE WHEN ('0x' || substr(md5('42:' || review_id), 1, 8))::UBIGINT / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS part
FROM reviews
"""

REVIEW_SAMPLE_SQL = """
SELECT DISTINCT review_id FROM reviews
WHERE ('0x' || substr(md5('7:sample:' || review_id), 1, 8))::UBIGINT / 4294967296.0 < 0.3
"""
