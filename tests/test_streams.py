"""Stream jobs behave like the batch jobs on the same lines."""

import tempfile

import numpy as np
from pyspark.sql import functions as F

from millstone.operators import discriminant
from millstone.streaming import quality, txns


def test_stream_parse_equals_batch(spark, sf_tiny):
    table = spark.read.parquet(f"{sf_tiny}/txn_stream.parquet")
    folder = tempfile.mkdtemp(prefix="millstone-stream-")
    table.write.mode("overwrite").parquet(f"{folder}/in")
    valid, _ = txns.parse_lines(txns.watch(spark, f"{folder}/in"))
    q = (valid.writeStream.format("memory").queryName("parsed_lines")
         .option("checkpointLocation", f"{folder}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = sorted(tuple(r) for r in spark.table("parsed_lines").collect())
    batch = sorted(tuple(r) for r in txns.parse_lines(table)[0].collect())
    assert streamed == batch


def test_windows_count_rows_arriving_hours_late(spark):
    folder = tempfile.mkdtemp(prefix="millstone-late-")
    # made-up lines: two on time, one arriving almost six hours after its event
    rows = [("f1", "2024-03-01 10:00:00", "2024-03-01 10:00:00", "1.0 1.0 2.0"),
            ("f2", "2024-03-01 16:00:00", "2024-03-01 16:00:00", "1.0 0.0 2.0"),
            ("f3", "2024-03-01 16:00:01", "2024-03-01 10:00:01.5", "1.0 1.0 2.0")]
    df = spark.createDataFrame(rows, "file_name string, a string, e string, line string").select(
        "file_name", F.col("a").cast("timestamp").alias("arrival_ts"),
        F.col("e").cast("timestamp").alias("event_ts"), "line")
    for i in range(3):
        df.where(F.col("file_name") == f"f{i + 1}").coalesce(1).write.mode("append").parquet(f"{folder}/in")
    out = txns.run_window_counts(spark, f"{folder}/in", f"{folder}/out", f"{folder}/cp")
    got = {str(r.window_start): (r.rows, r.flagged) for r in out.collect()}
    assert got["2024-03-01 10:00:00"] == (2, 2)
    assert got["2024-03-01 09:59:58"] == (1, 1)


def test_unfinished_attempts_are_ignored(spark):
    sink = tempfile.mkdtemp(prefix="millstone-attempts-")
    for batch in (0, 1, 2):
        txns.write_attempt(spark.range(batch * 10, batch * 10 + 5), sink, batch)
    txns.write_attempt(spark.range(10, 15), sink, 1)  # the same batch again, after a restart
    # What a crash leaves behind: rows, but no mark that all of them were written.
    spark.range(10, 12).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{sink}/batch_id=1/attempt=0")
    assert sorted(r.id for r in txns.read_committed(spark, sink).collect()) == [*range(5), *range(10, 15), *range(20, 25)]
    assert {r.batch_id for r in txns.read_committed(spark, sink, latest=2).collect()} == {1, 2}


def test_retraining_equals_a_fit_on_all_lines(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="millstone-retrain-")
    table = spark.read.parquet(f"{sf_tiny}/txn_stream.parquet")
    halves = table.randomSplit([1.0, 1.0], seed=4)
    for half in halves:  # stopped and started again in between
        half.repartition(2).write.mode("append").parquet(f"{root}/in")
        txns.start_retraining(spark, f"{root}/in", f"{root}/store", f"{root}/models", f"{root}/cp").awaitTermination()
    saved = txns.saved_models(spark, f"{root}/models")
    labels = {(r.batch_id, r.label) for r in txns.read_committed(spark, f"{root}/store").select("batch_id", "label").distinct().collect()}
    begun = max(min(b for b, label in labels if label == x) for x in (0.0, 1.0))  # a model needs lines of both labels
    assert sorted(saved) == list(range(begun, 4))
    weights, intercept = txns.load_version(spark, saved[3])
    valid = txns.parse_lines(table)[0]
    assert txns.read_committed(spark, f"{root}/store").count() == valid.count()
    rows = np.array(valid.select("x0", "x1", "label").collect(), float)
    x, yes = rows[:, :2], rows[:, 2] == 1
    pooled = sum(np.cov(x[g].T, bias=True) * g.sum() for g in (yes, ~yes)) / len(x)
    expected = np.linalg.solve(pooled, x[yes].mean(axis=0) - x[~yes].mean(axis=0))
    assert np.allclose(weights, expected, rtol=1e-6)
    assert np.isclose(intercept, np.log(yes.sum() / (~yes).sum()) - expected @ (x[yes].mean(axis=0) + x[~yes].mean(axis=0)) / 2, rtol=1e-6)


def test_features_that_do_not_vary_get_no_weight(spark):
    rows = spark.createDataFrame([(float(i), 3.0, float(i > 5)) for i in range(10)], "x double, y double, label double")
    weights, intercept = discriminant.fit(discriminant.count_totals(rows, ["x", "y"]))
    assert weights[0] > 0 and weights[1] == 0
    scored = rows.withColumn("p", discriminant.probability(["x", "y"], weights, intercept)).collect()
    assert all((r.p > 0.5) == (r.label == 1) for r in scored)


def test_streamed_alerts_equal_batch_alerts(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="millstone-alerts-")
    table = spark.read.parquet(f"{sf_tiny}/txn_stream.parquet")
    table.repartition(3).write.parquet(f"{root}/in")
    valid, _ = txns.parse_lines(table)
    model = txns.fit_stream_model(valid, f"{root}/model")
    txns.start_alerts(spark, f"{root}/in", f"{root}/model", f"{root}/out", f"{root}/cp", 1, threshold=0.1).awaitTermination()
    streamed = sorted(tuple(r) for r in txns.read_committed(spark, f"{root}/out").drop("batch_id").collect())
    assert streamed == sorted(tuple(r) for r in txns.alerts(valid, model, threshold=0.1).collect())
    assert streamed and all(r[0] <= r[3] < r[1] and r[6] > 0.1 for r in streamed)


def test_models_of_one_or_no_label(spark):
    root = tempfile.mkdtemp(prefix="millstone-single-")
    line = spark.createDataFrame([("f", 1.0, 1.0, 2.0)], "file_name string, x0 double, label double, x1 double").select(
        "*", *(F.lit("2024-03-01 10:00:01").cast("timestamp").alias(c) for c in ("event_ts", "arrival_ts")))
    assert txns.alerts(line, txns.fit_stream_model(line.limit(0), f"{root}/none")).count() == 0
    assert {r.score for r in txns.alerts(line, txns.fit_stream_model(line, f"{root}/one")).collect()} == {1.0}


def test_labels_that_arrive_later_are_matched_once(spark):
    root = tempfile.mkdtemp(prefix="millstone-quality-")
    at = lambda s: F.timestamp_seconds(F.lit(86_400) + F.col(s))
    made_up = [(i, 1800 * i, 1800 * i + 7200 * (i % 20), i % 3 == 0) for i in range(120)]  # some labels come after 24 hours and more
    txn = spark.createDataFrame(made_up, "txn_id long, s long, l long, fraud boolean")
    predictions, labels = f"{root}/predictions", f"{root}/labels"
    expected = {i for i, s, l, _ in made_up if l - s <= 86400}
    for first in (0, 60):  # stopped and started again in between
        part = txn.where((F.col("txn_id") >= first) & (F.col("txn_id") < first + 60))
        (part.select("txn_id", at("s").alias("event_ts"), (F.col("txn_id") % 2).cast("int").alias("prediction"))
         .coalesce(1).write.mode("append").parquet(predictions))
        late = txn.where((F.col("l") >= first * 1800) & ((F.col("l") < 60 * 1800) | F.lit(first > 0)))
        late.select("txn_id", at("l").alias("label_ts"), F.col("fraud").cast("int").alias("label")).coalesce(1).write.mode("append").parquet(labels)
        quality.start_matching(spark, predictions, labels, f"{root}/matches", f"{root}/cp").awaitTermination()
    found = quality.matches(spark, f"{root}/matches").collect()
    assert sorted(r.txn_id for r in found) == sorted(expected)
    assert all(r.label == (r.txn_id % 3 == 0) and r.prediction == r.txn_id % 2 for r in found)
    hours = quality.hourly_quality(spark.read.schema(quality.PREDICTION).parquet(predictions), quality.matches(spark, f"{root}/matches")).collect()
    assert all(r.txns == 2 == r.unlabelled + r.tp + r.fp + r.fn + r.tn for r in hours) and len(hours) == 60
    assert sum(r.unlabelled for r in hours) == 120 - len(expected)
