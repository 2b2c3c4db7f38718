"""Structured Streaming jobs over a watched folder of transaction lines.

Each line is ``x0 label x1``, space-separated.  The same parsing serves
batch and stream, so a stream and a batch read of the same files give the
same rows.  Sinks are written per micro-batch into a folder named by the
batch id and a fresh attempt id; a batch replayed after a crash writes a
second attempt, and readers keep one finished attempt per batch.  With the
checkpoint, output is exactly once and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millstone.functions.numbers import NUMBER
from millstone.operators import discriminant

LINE_SCHEMA = "file_name string, arrival_ts timestamp, event_ts timestamp, line string"
STRICT_NUMBER = rf"^{NUMBER}\z"


def line_fields(line: Column) -> tuple[Column, Column]:
    """(valid flag, fields): at least three single-space-separated numbers, field 1 is 0 or 1."""
    fields = F.split(line, " ", -1)
    nums = [F.get(fields, i) for i in range(3)]
    ok = (F.size(fields) >= 3)
    for n in nums:
        ok = ok & F.coalesce(n.rlike(STRICT_NUMBER), F.lit(False))
    ok = ok & F.coalesce(nums[1].try_cast("double").isin(0.0, 1.0), F.lit(False))
    return ok, fields


def parse_lines(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows of a batch or streaming DataFrame of lines.

    Valid rows gain x0, label and x1 as doubles (further fields ignored)
    and lose the raw line; rejected rows keep it.
    """
    ok, fields = line_fields(F.col(line))
    marked = df.withColumn("_ok", ok).withColumn("_f", fields)
    keep = [c for c in df.columns if c != line]
    valid = marked.where("_ok").select(
        *keep, *[F.get(F.col("_f"), i).try_cast("double").alias(n) for i, n in ((0, "x0"), (1, "label"), (2, "x1"))])
    rejected = marked.where(~F.col("_ok")).select(*df.columns)
    return valid, rejected


def watch(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
          fmt: str = "parquet") -> DataFrame:
    """Streaming DataFrame of the line files that appear in ``folder``."""
    reader = spark.readStream.format(fmt).schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def window_counts(valid: DataFrame, length: str = "3 seconds", slide: str = "2 seconds",
                  watermark: str = "6 hours 1 minute") -> DataFrame:
    """Rows and flagged rows per sliding event-time window.

    The watermark bounds state: a window is dropped once the largest event
    time seen is more than ``watermark`` past its end, which keeps every
    row that arrives up to six hours after its event.
    """
    w = F.window("event_ts", length, slide)
    return (valid.withWatermark("event_ts", watermark).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("label") == 1.0, 1)).alias("flagged"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "rows", "flagged"))


def write_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>/attempt=<fresh id>``."""
    df.write.parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def _files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in order, on any file system Spark can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(f.getPath().toString() for f in found or [])


def read_committed(spark: SparkSession, path: str, latest: int | None = None) -> DataFrame:
    """Rows of a per-batch sink, from one finished attempt per batch (the first by name).

    A crash can leave part of an attempt behind; only those that Spark marked
    as written in full count.  ``latest`` keeps only so many last batches.
    """
    attempts: dict[int, str] = {}
    for done in _files(spark, f"{path}/batch_id=*/attempt=*/_SUCCESS"):
        attempt = done.rpartition("/")[0]
        attempts.setdefault(int(attempt.split("/batch_id=")[-1].split("/")[0]), attempt)
    kept = sorted(attempts)[-latest:] if latest else sorted(attempts)
    return spark.read.option("basePath", path).parquet(*(attempts[b] for b in kept)).drop("attempt")


def saved_models(spark: SparkSession, models_dir: str) -> dict[int, str]:
    """Path of every model version that was saved in full, by batch id."""
    done = [p.rpartition("/")[0] for p in _files(spark, f"{models_dir}/v*/*/_COMPLETE")]
    return {int(p.split("/")[-2][1:]): p for p in done}


def _mark_complete(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_COMPLETE")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def _per_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, path, batch_id)
    return write


def run_window_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_trigger: int = 1, **window) -> DataFrame:
    """Stream the folder to completion; return the final count of every window.

    Updated windows are written per micro-batch; the final value of a
    window is the one from its latest batch.
    """
    valid, _ = parse_lines(watch(spark, source, files_per_trigger))
    counts = window_counts(valid, **window)
    q = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_per_batch_writer(sink)).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_windows(spark, sink)


def latest_windows(spark: SparkSession, sink: str) -> DataFrame:
    updates = read_committed(spark, sink)
    w = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("window_start", "window_end", "rows", "flagged"))


def fit_stream_model(train: DataFrame, path: str) -> PipelineModel:
    """Logistic regression on (x0, x1), saved with its feature assembly.

    Without any line to learn from, every line scores 0.
    """
    if train.isEmpty():
        train = train.sparkSession.createDataFrame([(0.0, 0.0, 0.0)], "x0 double, label double, x1 double")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["x0", "x1"], outputCol="features"),
                            LogisticRegression()])
    model = pipe.fit(train)
    model.write().save(path)
    return model


def score(valid: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(valid).select(
        "file_name", "event_ts", "x0", "label", "x1", F.col("prediction").cast("int").alias("prediction"))


def start_scoring(spark: SparkSession, source: str, model_path: str, sink: str, quarantine: str,
                  checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Score new line files with the saved model until the folder is drained.

    The model is loaded once; each micro-batch appends its predictions
    under the batch id and its malformed lines to the quarantine.
    """
    model = PipelineModel.load(model_path)
    lines = watch(spark, source, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        valid, rejected = parse_lines(batch)
        write_attempt(score(valid, model), sink, batch_id)
        write_attempt(rejected, quarantine, batch_id)
        batch.unpersist()

    return (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def alerts(valid: DataFrame, model: PipelineModel, threshold: float = 0.5,
           length: str = "3 seconds", slide: str = "2 seconds") -> DataFrame:
    """Lines that score above ``threshold``, once for each sliding window they fall into.

    ``late`` marks lines that arrived when the window was already over.
    """
    scored = model.transform(valid).withColumn("score", vector_to_array("probability")[1]).where(F.col("score") > threshold)
    return (scored.withColumn("w", F.window("event_ts", length, slide))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "file_name", "event_ts",
                    "x0", "x1", "score", (F.col("arrival_ts") >= F.col("w.end")).alias("late")))


def start_alerts(spark: SparkSession, source: str, model_path: str, sink: str, checkpoint: str,
                 files_per_trigger: int | None = None, **settings) -> StreamingQuery:
    """Write the alerts of new line files with the saved model until the folder is drained.

    An alert needs no other line, so lines that arrive hours late raise theirs
    without any state being kept.  ``settings`` go to ``alerts``.
    """
    model = PipelineModel.load(model_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_attempt(alerts(parse_lines(batch)[0], model, **settings), sink, batch_id)

    return (watch(spark, source, files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def _totals_before(spark: SparkSession, path: str, batch_id: int) -> dict[float, discriminant.Totals]:
    """The totals over all batches before ``batch_id``, as its predecessor left them."""
    done = _files(spark, f"{path}/batch_id={batch_id - 1}/attempt=*/_SUCCESS")
    return discriminant.from_rows(spark.read.parquet(done[0].rpartition("/")[0]).collect()) if done else {}


def load_version(spark: SparkSession, path: str) -> tuple[list[float], float]:
    """(weights, intercept) of a saved model version, over x0 and x1."""
    row = spark.read.parquet(path).first()
    return list(row.weights), row.intercept


def start_retraining(spark: SparkSession, source: str, store: str, models_dir: str,
                     checkpoint: str, files_per_trigger: int | None = 1) -> StreamingQuery:
    """Store each micro-batch of valid lines, refit the model with them, save a model version.

    A refit reads only the new lines: the totals of all earlier ones are kept
    as a record of a few numbers (see ``operators.discriminant``), so a batch
    costs the same after a year as on the first day, and the model is the one
    that all lines at once would give.  There is no version before lines of
    both labels have come.

    Stored batches, totals and model versions are keyed by batch id: a replayed
    batch adds a second attempt that readers ignore, and a version saved in
    full is kept (see ``saved_models``).
    """
    lines, totals_dir = watch(spark, source, files_per_trigger), f"{models_dir}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = parse_lines(batch)[0].cache()
        write_attempt(valid, store, batch_id)
        seen = discriminant.merge(_totals_before(spark, totals_dir, batch_id), discriminant.count_totals(valid, ["x0", "x1"]))
        valid.unpersist()
        write_attempt(spark.createDataFrame(discriminant.to_rows(seen), discriminant.TOTALS), totals_dir, batch_id)
        if batch_id in saved_models(spark, models_dir) or len(seen) < 2:
            return
        version = f"{models_dir}/v{batch_id:06d}/{uuid.uuid4().hex}"
        spark.createDataFrame([discriminant.fit(seen)], "weights array<double>, intercept double").write.parquet(version)
        _mark_complete(spark, version)

    return (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())
