"""How well a running model does, once the true labels arrive hours after its predictions.

Two streams meet here: predictions, written as transactions come in, and
labels.  Both are kept in the join's state only as long as a partner may still
come, which the watermarks of both streams decide.  Sources, predictions and
matches are folders of Parquet files; Spark's file sink writes each
micro-batch exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

PREDICTION = "txn_id long, event_ts timestamp, prediction int"
LABEL = "txn_id long, label_ts timestamp, label int"
MATCH = "txn_id long, event_ts timestamp, prediction int, label_ts timestamp, label int"
#: Labels that come later than this after their transaction are ignored.
WAIT = "24 hours"


def _read(spark: SparkSession, folder: str, schema: str | StructType, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(folder)


def _write(rows: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    return rows.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_predictions(spark: SparkSession, source: str, schema: str | StructType, model_path: str, predictions: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Predict new transactions (txn_id, event_ts and the model's features) with a saved model until the folder is drained."""
    model = PipelineModel.load(model_path)
    scored = model.transform(_read(spark, source, schema, files_per_trigger))
    return _write(scored.select("txn_id", "event_ts", F.col("prediction").cast("int").alias("prediction")), predictions, checkpoint)


def start_matching(spark: SparkSession, predictions: str, labels: str, matches: str, checkpoint: str,
                   files_per_trigger: int | None = None, lateness: str = "1 hour", wait: str = WAIT) -> StreamingQuery:
    """Match each prediction with its label, once, until both folders are drained.

    A label counts if it comes within ``wait`` of its transaction.  Rows of
    either stream may be out of order by up to ``lateness``.
    """
    made = _read(spark, predictions, PREDICTION, files_per_trigger).withWatermark("event_ts", lateness)
    came = _read(spark, labels, LABEL, files_per_trigger).withColumnRenamed("txn_id", "labelled_id").withWatermark("label_ts", lateness)
    in_time = F.expr(f"txn_id = labelled_id AND label_ts >= event_ts AND label_ts <= event_ts + INTERVAL {wait}")
    return _write(made.join(came, in_time).drop("labelled_id"), matches, checkpoint)


def matches(spark: SparkSession, folder: str) -> DataFrame:
    """All matches written so far."""
    return spark.read.schema(MATCH).parquet(folder)


def hourly_quality(predictions: DataFrame, matched: DataFrame) -> DataFrame:
    """Per hour (counted from 1970): txns, those without a label, and the others by prediction and label."""
    rows = predictions.join(matched.select("txn_id", "label"), "txn_id", "left")
    case = lambda p, l: F.count_if((F.col("prediction") == p) & (F.col("label") == l))
    return rows.groupBy(F.floor(F.unix_micros("event_ts") / 3_600_000_000).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(F.col("label").isNull()).alias("unlabelled"),
        case(1, 1).alias("tp"), case(1, 0).alias("fp"), case(0, 1).alias("fn"), case(0, 0).alias("tn"))
