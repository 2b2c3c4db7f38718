"""Remove every byte of text that lies in a passage which also occurs elsewhere.

Passages are compared exactly, by sorting suffixes column by column: each
round puts one more symbol in front of every slice, and updates the sorted
order (the Burrows-Wheeler transform of the collection, read down a column)
and the length of the prefix each suffix shares with the one before it.  The
slices are aligned at an anchor that equal passages share, so the suffixes of
one column only have to be sorted among themselves: a round is one stable sort
by one symbol.  Columns are read one after another from the slices that
Spark's external sort delivers, and a batch of them bounds the memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millstone.llm.common import text_slices
from millstone.llm.repeats import byte_units, covered, with_repeats
from millstone.session import load_table

WINDOW = 200
GRAM = 32


def repeated_by_columns(lead: np.ndarray, windows: np.ndarray, flat: np.ndarray, starts: np.ndarray,
                        window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of each slice that some other slice has at the same distance from its anchor.

    Returns runs: the slice, the first window in it and how many follow.
    """
    many, size = len(lead), np.diff(starts)
    left = lead.max() - lead
    right = left + size
    columns = np.zeros((int(right.max()), many), np.uint8)
    row = np.repeat(np.arange(many), size)
    columns[np.arange(len(flat)) - np.repeat(starts[:-1] - left, size), row] = flat
    order = np.arange(many)
    shared = np.zeros(many + 1, np.int32)  # prefix shared with the suffix before, 0 at both ends
    repeated = np.zeros((int((left + windows).max()), many), bool)
    for c in range(len(columns) - 1, -1, -1):
        symbol = columns[c][order]
        turn = np.argsort(symbol, kind="stable")
        equal = np.flatnonzero(symbol[turn[1:]] == symbol[turn[:-1]])
        longer = np.zeros(many + 1, np.int32)
        if len(equal):
            between = np.empty(2 * len(equal), np.int64)
            between[::2], between[1::2] = turn[equal] + 1, turn[equal + 1] + 1
            longer[equal + 1] = np.minimum.reduceat(shared, between)[::2] + 1
        order = order[turn]
        there = (left[order] <= c) & (c < right[order])
        longer[1:many][~(there[1:] & there[:-1])] = 0
        shared = longer
        if c < len(repeated):
            near = np.maximum(shared[:-1], shared[1:]) >= window
            repeated[c, order] = near & (left[order] <= c) & (c < (left + windows)[order])
    edges = np.diff(np.pad(repeated.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    which, first = np.nonzero(edges == 1)
    return which, first - left[which], np.nonzero(edges == -1)[1] - first


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs removed) and ``kept``, the other bytes joined.

    A byte goes if a string of ``window`` bytes that covers it also starts
    anywhere else in ``docs``, the same document included.  Strings are judged
    on the input, and never cross documents.  A null text counts as empty;
    repeated rows are documents of their own, so both lose what they share.
    """
    def compare(*slices):
        return repeated_by_columns(*slices, window)

    rows = with_repeats(spark, docs, byte_units, compare, window, min(GRAM, window), [])
    schema = T.StructType([rows.schema["doc_id"]] + [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
                          + [T.StructField("kept", T.BinaryType())])

    def cut(batches):
        for batch in text_slices(batches):
            out = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = text.as_buffer()
                n, runs = len(data), runs.as_py()
                if runs is None:
                    out.append((n, 0, 0, data.to_pybytes()))
                    continue
                gone = covered(runs, window, n)
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((n, int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")] + [pa.array(c, pa.int64()) for c in columns[:3]] + [pa.array(columns[3], pa.binary())],
                names=schema.names)

    return rows.mapInArrow(cut, schema)


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 200-byte strings leaves of every document, with a digest."""
    kept = remove_repeated_bytes(spark, load_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
