"""Clustering jobs on a text dump of 2-D points (``point_lines``)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.functions.hashing import hash_unit
from millstone.operators import clustering, metrics, neighbours
from millstone.session import load_table, work_dir
from millstone.sources.points import other_lines
from millstone.sources.points import read_points as parse_points


def valid_points(spark: SparkSession, folder: str, observation=None) -> DataFrame:
    return parse_points(load_table(spark, folder, "point_lines"), observation=observation)


def read_points(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Points (file_name, line_no, x, y) from the lines with exactly two numbers; other lines go to a quarantine."""
    other_lines(load_table(spark, folder, "point_lines")).write.parquet(out_dir or work_dir(spark, "dropped_point_lines"))
    return valid_points(spark, folder)


def first_points(points: DataFrame, k: int = 7) -> list[tuple]:
    """The k points earliest in (file_name, line_no) order, as fixed centres."""
    rows = points.orderBy("file_name", "line_no").limit(k).select("x", "y").collect()
    return [(r["x"], r["y"]) for r in rows]


def assign_fixed_centres(spark: SparkSession, folder: str, centres: list[tuple] | None = None) -> DataFrame:
    """Nearest fixed centre (ties to the lower number) and distance for every point."""
    pts = valid_points(spark, folder)
    centres = centres or first_points(pts)
    return clustering.assign_clusters(pts, centres).select("file_name", "line_no", "centre", "distance")


def fixed_centre_cost(spark: SparkSession, folder: str, centres: list[tuple] | None = None) -> DataFrame:
    """Point count, sum of distances and of squared distances to the nearest fixed centre."""
    pts = valid_points(spark, folder)
    centres = centres or first_points(pts)
    return clustering.cluster_cost(pts, centres)


def neighbours_in_cluster(spark: SparkSession, folder: str, k: int = 3,
                          centres: list[tuple] | None = None) -> DataFrame:
    """Each point's k closest other points with the same fixed centre.

    Exact: a tree splits the points into boxes, and a point is compared only
    with boxes that can hold a closer one (see ``operators.neighbours``).
    """
    pts = valid_points(spark, folder)
    centres = centres or first_points(pts)
    labelled = clustering.assign_clusters(pts, centres)
    found = neighbours.nearest_in_group(labelled, ["file_name", "line_no"], "centre", ["x", "y"], k)
    return found.select("file_name", "line_no", "rank", F.col("near_file_name").alias("nb_file_name"),
                        F.col("near_line_no").alias("nb_line_no"), "distance")


def cluster_points(spark: SparkSession, folder: str, k: int = 7, max_iter: int = 300,
                   restarts: int = 10, out_dir: str | None = None) -> DataFrame:
    """Best of 10 k-means restarts with 7 centres; one row per centre with its size."""
    pts = valid_points(spark, folder).select("x", "y").cache()
    centres, cost = clustering.fit_kmeans_curve(pts, [k], restarts=restarts, passes=max_iter)[k]
    path = out_dir or work_dir(spark, "cluster_points")
    clustering.save_centres(spark, centres, f"{path}/model")
    sizes = clustering.assign_clusters(pts, centres).groupBy("centre").agg(F.count(F.lit(1)).alias("size"))
    table = spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(centres)],
                                  "centre int, x double, y double")
    out = (table.join(sizes, "centre", "left")
           .select("centre", "x", "y", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                   F.lit(float(cost)).alias("cost")))
    out.write.parquet(f"{path}/centres")
    return spark.read.parquet(f"{path}/centres")


def points_cost_curve(spark: SparkSession, folder: str, ks: list[int] | None = None,
                      restarts: int = 10) -> DataFrame:
    """K-means cost for each k from 1 to 14 on the same points."""
    fits = clustering.fit_kmeans_curve(valid_points(spark, folder), ks or list(range(1, 15)), restarts=restarts)
    return spark.createDataFrame([(k, cost) for k, (_, cost) in sorted(fits.items())], "k int, cost double")


def select_clusters(spark: SparkSession, folder: str, max_k: int = 30, ratio: float = 0.05,
                    restarts: int = 10) -> DataFrame:
    """Elbow of the cost curve on a 30% sample, then that k fitted on all points."""
    pts = valid_points(spark, folder)
    u = hash_unit(F.lit("7:"), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    fits = clustering.fit_kmeans_curve(pts.where(u < 0.3), list(range(1, max_k + 1)), restarts=restarts)
    costs = {k: cost for k, (_, cost) in fits.items()}
    chosen = clustering.elbow(costs, ratio)
    _, full = clustering.fit_kmeans_curve(pts, [chosen], restarts=restarts)[chosen]
    rows = [(k, c, k == chosen, full if k == chosen else None) for k, c in sorted(costs.items())]
    return spark.createDataFrame(rows, "k int, sample_cost double, chosen boolean, full_cost double")


def cluster_then_classify(spark: SparkSession, folder: str, k: int = 7, restarts: int = 3) -> DataFrame:
    """Learn to predict a point's k-means cluster; test confusion counts per cluster.

    Cluster ids from k-means on the training points become labels; a
    decision tree learns them and is scored on held-out points
    (hash split of file and line).
    """
    pts = valid_points(spark, folder).cache()
    u = hash_unit(F.lit("42:"), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    train, test = pts.where(u < 0.8), pts.where(u >= 0.8)
    centres, _ = clustering.fit_kmeans(train, k, restarts=restarts)
    labelled = lambda df: clustering.assign_clusters(df, centres).withColumn(
        "label", F.col("centre").cast("double"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["x", "y"], outputCol="features"),
                            DecisionTreeClassifier(maxDepth=8, seed=42)])
    model = pipe.fit(labelled(train))
    scored = model.transform(labelled(test))
    return metrics.confusion(scored, "label", "prediction", classes=tuple(range(k)))


_POINTS_SQL = r"""
WITH p AS (
  SELECT file_name, line_no,
         CAST(regexp_extract(line, '^\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$', 1) AS DOUBLE) AS x,
         CAST(regexp_extract(line, '^\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$', 2) AS DOUBLE) AS y
  FROM point_lines
  WHERE regexp_full_match(line, '\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*')
)
"""

READ_POINTS_SQL = _POINTS_SQL + "SELECT * FROM p"

_CENTRES_SQL = _POINTS_SQL + """,
c AS (SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) - 1 AS INTEGER) AS centre, x AS cx, y AS cy
      FROM p ORDER BY file_name, line_no LIMIT 7),
d AS (SELECT p.file_name, p.line_no, c.centre, sqrt((p.x - c.cx) ** 2 + (p.y - c.cy) ** 2) AS distance
      FROM p, c),
a AS (SELECT file_name, line_no, arg_min(centre, [distance, centre]) AS centre, min(distance) AS distance
      FROM d GROUP BY file_name, line_no)
"""

ASSIGN_FIXED_CENTRES_SQL = _CENTRES_SQL + "SELECT * FROM a"

FIXED_CENTRE_COST_SQL = _CENTRES_SQL + """
SELECT count(*) AS points, sum(distance) AS cost, sum(distance * distance) AS squared_cost FROM a
"""

NEIGHBOURS_IN_CLUSTER_SQL = _CENTRES_SQL + """,
pc AS (SELECT a.file_name, a.line_no, a.centre, p.x, p.y FROM a JOIN p USING (file_name, line_no)),
pr AS (SELECT q.file_name, q.line_no, i.file_name AS nb_file_name, i.line_no AS nb_line_no,
              sqrt((q.x - i.x) ** 2 + (q.y - i.y) ** 2) AS distance
       FROM pc q JOIN pc i ON q.centre = i.centre AND NOT (q.file_name = i.file_name AND q.line_no = i.line_no)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name, line_no ORDER BY distance, nb_file_name, nb_line_no)
                     AS INTEGER) AS rank FROM pr)
SELECT file_name, line_no, rank, nb_file_name, nb_line_no, distance FROM r WHERE rank <= 3
"""
