"""Fingerprints that change only where a text changes, and how alike two of them are.

A rolling hash of seven bytes decides where a text is cut, so equal passages
are cut alike wherever they stand.  Each piece gives one symbol.  Pieces have
about one length per text, doubling from one class of text lengths to the next;
a fingerprint holds the symbols for its own length and for the double, so that
texts of neighbouring classes can still be compared.  Likeness is one minus the
edit distance of the symbols, over the longer of the two.

A fingerprint reads ``length:symbols:symbols``, two letters a symbol.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.llm.common import id_and_text, text_slices

WINDOW = 7
#: A text of so many pieces moves on to pieces of the double length.
MOST_PIECES = 64
SHORTEST = 2
#: Odd numbers that mix the bytes of a window and the sum of them.
BYTE_FACTOR, MIX = np.uint32(0x01000193), np.uint32(0x9E3779B1)
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Bytes hashed at once, which bounds the memory for long texts.
AT_ONCE = 1 << 20


def _cuts(data: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Where windows end that may cut the text into pieces of about ``length`` bytes, and of twice that."""
    single, double = [], []
    bits = np.uint32(32 - length.bit_length() + 1)
    for first in range(0, len(data), AT_ONCE):
        part = data[max(0, first - WINDOW + 1):first + AT_ONCE].astype(np.uint32) + np.uint32(1)
        hashed = part.copy()
        for back in range(1, min(WINDOW, len(part))):
            hashed[back:] += part[:-back] * BYTE_FACTOR ** np.uint32(back)
        hashed ^= hashed >> np.uint32(15)
        hashed *= MIX
        skip = min(first, WINDOW - 1)
        ends = np.flatnonzero(hashed[skip:] >> bits == 0)
        single.extend((ends + first + 1).tolist())
        double.extend((ends[hashed[skip:][ends] >> (bits - np.uint32(1)) == 0] + first + 1).tolist())
    return single, double


def _symbols(data: memoryview, cuts: list[int], length: int) -> str:
    """Two letters for each piece; pieces are a quarter to four times as long as ``length``."""
    out, start, end = [], 0, len(data)
    while start < end:
        at = bisect_left(cuts, start + max(1, length // 4))
        stop = min(end, start + 4 * length, cuts[at] if at < len(cuts) else end)
        code = zlib.crc32(data[start:stop])
        out.append(LETTERS[code >> 26] + LETTERS[code >> 20 & 63])
        start = stop
    return "".join(out)


def fingerprint(text: bytes) -> str:
    """The fingerprint of a UTF-8 text; equal texts have equal ones, an empty text has no symbols."""
    length = SHORTEST
    while length * MOST_PIECES <= len(text):
        length *= 2
    single, double = _cuts(np.frombuffer(text, np.uint8), length)
    view = memoryview(text)
    return f"{length}:{_symbols(view, single, length)}:{_symbols(view, double, 2 * length)}"


def edit_distance(a: str, b: str) -> int:
    """Fewest symbols (two letters each) to insert, delete or replace, a column of the table per step."""
    a, b = ([s[i:i + 2] for i in range(0, len(s), 2)] for s in (a, b))
    if not a:
        return len(b)
    places: dict[str, int] = {}
    for i, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    more, less, distance = every, 0, len(a)
    for symbol in b:
        same = places.get(symbol, 0)
        level = (((same & more) + more) ^ more) | same | less
        up, down = less | ~(level | more) & every, more & level
        distance += bool(up & last) - bool(down & last)
        up = up << 1 | 1
        more, less = (down << 1 | ~(level | up)) & every, up & level
    return distance


def likeness(a: str, b: str) -> float:
    """From 0 (nothing in common, or lengths too far apart) to 1 (equal fingerprints)."""
    if a == b:
        return 1.0
    (m, a1, a2), (n, b1, b2) = a.split(":"), b.split(":")
    pairs = {1: [(a1, b1), (a2, b2)], 2: [(a2, b1)], 0.5: [(a1, b2)]}.get(int(n) / int(m), [])
    return max((1 - 2 * edit_distance(x, y) / max(len(x), len(y)) for x, y in pairs if x or y), default=0.0)


def compare_texts(rows: DataFrame, others: list[str], keep: list[str], text_col: str = "text") -> DataFrame:
    """Per row: the columns ``keep``, fingerprint, and <other>_fingerprint and near_<other> for each other text column.

    near_<other> says how alike the row's text and that other text are.  A
    null text counts as empty; two empty texts are alike, an empty one and any
    other are not.  Repeated rows are returned as often as they come.
    """
    texts = [text_col, *others]
    sides = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"text{i or ''}") for i, c in enumerate(texts)]
    kept = [F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)]
    slim = rows.select(*kept, *sides)
    fields = [f"keep{i} {slim.schema[f'keep{i}'].dataType.simpleString()}" for i in range(len(keep))]
    fields += ["print string", *(f"print{i} string, near{i} double" for i in range(1, len(texts)))]

    def compare(batches):
        for batch in text_slices(batches):
            known: dict[bytes, str] = {}
            prints = []
            for i in range(len(texts)):
                column = [t.as_buffer().to_pybytes() for t in batch.column(f"text{i or ''}")]
                for t in column:
                    if t not in known:
                        known[t] = fingerprint(t)
                prints.append([known[t] for t in column])
            columns = [batch.column(f"keep{i}") for i in range(len(keep))] + [pa.array(prints[0], pa.string())]
            for other in prints[1:]:
                columns += [pa.array(other, pa.string()), pa.array(map(likeness, prints[0], other), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for part in fields for f in part.split(", ")])

    names = [*keep, "fingerprint", *(f(c) for c in others for f in ("{}_fingerprint".format, "near_{}".format))]
    return slim.mapInArrow(compare, ", ".join(fields)).toDF(*names)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id and the fingerprint of its text; a null text counts as empty."""
    return compare_texts(id_and_text(docs, id_col, text_col), [], ["doc_id"])
