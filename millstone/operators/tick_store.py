"""A stored table of tick buckets that is updated day by day and read by stock.

The table has one folder per date, and in it the stocks are dealt to a fixed
number of files.  An update rewrites the folders of the dates that it changes
and no others; a lookup of one stock between two dates opens one file per day.
Every write replaces whole folders at once, so a failed or repeated update
leaves each day as it was before or as it should be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.operators.ticks import bucket_keys, bucket_ticks
from millstone.session import session_setting, work_dir

#: Ticks that a file should hold, and the most files per date.
FILE_TICKS, MOST_FILES = 2_000_000, 4096


def files_per_date(ticks: DataFrame) -> int:
    """How many files the ticks (date, ...) of one date should be dealt to."""
    size = ticks.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("date").alias("dates")).first()
    return min(MOST_FILES, max(1, size.n // (FILE_TICKS * max(1, size.dates))))


def _dealt(buckets: DataFrame, files: int) -> DataFrame:
    """Rows of one file in one task: by date, and by the table's own hash of the stock."""
    return buckets.repartition("date", F.pmod(F.hash("permno"), F.lit(files)))


def create_store(spark: SparkSession, table: str, buckets: DataFrame, path: str, files: int = 16) -> None:
    """Store bucket rows (permno, date, perhaps hour, ticks) below ``path`` as the new table ``table``.

    The stocks of each date are dealt to ``files`` files.
    """
    (_dealt(buckets, files).write.partitionBy("date").bucketBy(files, "permno").sortBy(*[c for c in bucket_keys(buckets) if c != "date"])
     .option("path", path).saveAsTable(table))


def _overwrite(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the dates that ``rows`` has; other dates are not touched."""
    files = int(spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Num Buckets'").first().data_type)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        _dealt(rows.select(*spark.table(table).columns), files).write.insertInto(table, overwrite=True)


def _staged(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = work_dir(spark, "tick_store_update")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def add_ticks(spark: SparkSession, table: str, new: DataFrame) -> DataFrame:
    """Add ticks (permno, date, second, price) to the sets in the store; returns (date, added) of the dates that changed.

    A tick that is stored already adds nothing, and a date to which nothing is
    added is not rewritten, so that a repeated update changes no file.
    """
    stored = spark.table(table)
    keys = bucket_keys(stored)
    update = _staged(spark, bucket_ticks(new, "hour" if "hour" in keys else "day").withColumnRenamed("ticks", "new"))
    old = stored.join(F.broadcast(update.select("date").distinct()), "date", "left_semi")  # one row per date
    none = F.array().cast(stored.schema["ticks"].dataType)
    both = old.join(update, keys, "full_outer").withColumn("ticks", F.coalesce("ticks", none))
    merged = _staged(spark, both.select(*keys, F.array_sort(F.array_union("ticks", F.coalesce("new", none))).alias("ticks"), F.size("ticks").alias("before"))
                     .withColumn("added", (F.size("ticks") - F.col("before")).cast("long")))
    changed = _staged(spark, merged.groupBy("date").agg(F.sum("added").alias("added")).where("added > 0"))
    if not changed.isEmpty():
        _overwrite(spark, table, merged.join(F.broadcast(changed.select("date")), "date", "left_semi"))
    return changed


def change_rows(spark: SparkSession, table: str, inserts: DataFrame, delete_where: Column | None = None) -> DataFrame:
    """Replace whole rows by key (or add them), then delete by predicate; returns the dates that changed.

    Only dates with an inserted or deleted row are rewritten.  A predicate that
    evaluates to null keeps the row.  A date left without rows goes from the table.
    """
    stored = spark.table(table)
    keys = bucket_keys(stored)
    gone = F.lit(False) if delete_where is None else F.coalesce(delete_where, F.lit(False))
    new = _staged(spark, inserts.select(*stored.columns))
    dates = _staged(spark, new.select("date").union(stored.where(gone).select("date")).distinct())
    old = stored.join(F.broadcast(dates), "date", "left_semi").join(new.select(*keys), keys, "left_anti")
    rows = _staged(spark, old.unionByName(new).where(~gone))
    _overwrite(spark, table, rows)
    for r in dates.join(rows, "date", "left_anti").collect():  # at most one row per date
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (date = DATE '{r.date}')")
    return dates


def lookup(spark: SparkSession, table: str, permno: int, start: str, end: str) -> DataFrame:
    """Stored buckets of one stock between two dates, both included; other dates and files are not opened."""
    return spark.table(table).where((F.col("permno") == F.lit(permno).cast("long")) & F.col("date").between(
        F.lit(start).cast("date"), F.lit(end).cast("date")))
