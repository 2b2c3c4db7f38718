"""Batch views of the transaction-line jobs (the same parsing as the streams)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstone.session import load_table, work_dir
from millstone.streaming.txns import parse_lines


def parse_txn_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid transaction lines as (file_name, arrival_ts, event_ts, x0, label, x1); rejected lines go to a quarantine."""
    valid, rejected = parse_lines(load_table(spark, folder, "txn_stream"))
    rejected.write.parquet(out_dir or work_dir(spark, "rejected_txn_lines"))
    return valid


PARSE_TXN_STREAM_SQL = r"""
WITH f AS (SELECT *, string_split(line, ' ') AS p FROM txn_stream)
SELECT file_name, arrival_ts, event_ts, CAST(p[1] AS DOUBLE) AS x0, CAST(p[2] AS DOUBLE) AS label,
       CAST(p[3] AS DOUBLE) AS x1
FROM f
WHERE len(p) >= 3
  AND regexp_full_match(p[1], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
  AND regexp_full_match(p[2], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
  AND regexp_full_match(p[3], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
  AND CAST(p[2] AS DOUBLE) IN (0.0, 1.0)
"""
