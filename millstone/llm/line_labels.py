"""Keep documents that are mostly content, judged line by line.

A linear-chain conditional random field labels every line as content or
boilerplate from how it is written and from its neighbours.  The model learns
from document labels: all lines of good documents are content, and those of
bad documents boilerplate unless they read like content.  A document stays if
enough of its words lie in content lines.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.common import id_and_text, text_slices
from millstone.session import load_table

#: At most so many labelled documents are used to fit the model.
TRAINING_ROWS = 2_000
#: Least share of a document's words in content lines.
CONTENT = 0.7
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
STEPS, SPAN = 100, 32  # training rounds, lines of a training chain

ODD = re.compile(r"[^\w\s.,;:'\"()?!-]|!!")
SHARES = 8


def line_features(line: str, seen: bool) -> list[float]:
    """How a line is written, as numbers from 0 to 1; the first is always 1."""
    words = line.split()
    n = len(words)
    if not n:
        return [1.0] + [0.0] * (SHARES - 1)
    letters = len(line) - line.count(" ")
    return [1.0, min(1.0, len(ODD.findall(line)) / n), 1.0 if line.isupper() and n > 2 else 0.0, 1 - len(set(words)) / n,
            sum(map(str.isdigit, words)) / n, float(n < 4), float(seen), min(1.0, letters / n / 20)]


def log_sum(x: np.ndarray) -> np.ndarray:
    """Over the first of two states."""
    return np.logaddexp(x[..., 0, :], x[..., 1, :])


def fit_chain(features: list[np.ndarray], content: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature, label) and transitions (label, label) of highest likelihood."""
    pieces = [(x[i:i + SPAN], y[i:i + SPAN]) for x, y in zip(features, content) for i in range(0, len(x), SPAN)]
    n, longest = len(pieces), max((len(x) for x, _ in pieces), default=0)
    weights, moves = np.zeros((SHARES, 2)), np.zeros((2, 2))
    if not n:
        return weights, moves
    x, y, there = np.zeros((longest, n, SHARES)), np.zeros((longest, n), int), np.zeros((longest, n))
    for i, (a, b) in enumerate(pieces):
        x[:len(a), i], y[:len(b), i], there[:len(a), i] = a, b, 1
    lines = there.sum()
    own = np.eye(2)[y] * there[..., None]
    seen_w = np.einsum("tnf,tnk->fk", x, own)
    both = there[1:] * there[:-1]
    seen_m = np.einsum("tni,tnj,tn->ij", own[:-1], own[1:], both)
    first, second = [np.zeros_like(weights), np.zeros_like(moves)], [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, STEPS + 1):
        emit = x @ weights
        ahead, behind = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = emit[0]
        for t in range(1, longest):
            ahead[t] = np.where(there[t][:, None] > 0, emit[t] + log_sum(ahead[t - 1][:, :, None] + moves), ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            later = np.logaddexp(*((emit[t + 1] + behind[t + 1])[:, k, None] + moves[:, k] for k in (0, 1)))
            behind[t] = np.where(there[t + 1][:, None] > 0, later, 0)
        total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
        chance = np.exp(ahead + behind - total[:, None]) * there[..., None]
        pair = np.exp(ahead[:-1][..., :, None] + moves + (emit[1:] + behind[1:])[..., None, :] - total[:, None, None]) * both[..., None, None]
        slopes = [(seen_w - np.einsum("tnf,tnk->fk", x, chance)) / lines - 1e-4 * weights, (seen_m - pair.sum((0, 1))) / lines - 1e-4 * moves]
        for value, slope, a, b in zip((weights, moves), slopes, first, second):
            a += 0.1 * (slope - a)
            b += 0.01 * (slope ** 2 - b)
            value += 0.2 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    return weights, moves


def best_labels(features: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> list[int]:
    """The likeliest labels of all lines together (1: content), by Viterbi decoding."""
    (aa, ab), (ba, bb) = moves.tolist()
    a = b = 0.0
    came = []
    for ea, eb in (features @ weights).tolist():
        to_a, to_b = a + aa < b + ba, a + ab < b + bb
        a, b = (b + ba if to_a else a + aa) + ea, (b + bb if to_b else a + ab) + eb
        came.append((to_a, to_b))
    label, labels = int(b >= a), []
    for step in reversed(came):
        labels.append(label)
        label = int(step[label])
    return labels[::-1]


def features_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and word count of every line that has a word."""
    lines, seen = [], set()
    for line in text.split("\n"):
        if line := line.strip():
            lines.append((line_features(line, line in seen), line.count(" ") + 1))
            seen.add(line)
    return np.array([f for f, _ in lines]).reshape(-1, SHARES), np.array([n for _, n in lines], int)


def learn_lines(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model to at most TRAINING_ROWS labelled documents (doc_id, quality 0 or 1)."""
    rows = (labels.where("quality IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "quality")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def measure(batches):
        for batch in text_slices(batches):
            lines = [features_of(t)[0].astype("<f4").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(lines, pa.binary())], names=["quality", "lines"])

    sample = docs.join(F.broadcast(rows), "doc_id").select("text", "quality")  # bounded by TRAINING_ROWS
    found = [(r.quality, np.frombuffer(r.lines, "<f4").reshape(-1, SHARES).astype(float))
             for r in sample.mapInArrow(measure, "quality int, lines binary").toLocalIterator()]
    features = [x for _, x in found]
    model = fit_chain(features, [np.full(len(x), q) for q, x in found])
    # Lines of bad documents that read like content count as content from here on.
    return fit_chain(features, [np.full(len(x), 1) if q else np.array(best_labels(x, *model), int) for q, x in found])


def repeated_words(words: list[bytes]) -> int:
    """Words in runs of five that the text has twice or more."""
    if len(words) <= WINDOW:
        return 0
    with np.errstate(over="ignore"):
        ids = np.fromiter(map(hash, words), np.int64, len(words))
        runs = np.zeros(len(words) - WINDOW + 1, np.int64)
        for k in range(WINDOW):
            runs = runs * np.int64(0x2545F4914F6CDD1D) + ids[k:k + len(runs)]
    order = np.argsort(runs)
    equal = runs[order[1:]] == runs[order[:-1]]
    if not equal.any():
        return 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    turns = np.zeros(len(words) + 1, np.int64)
    turns[:len(runs)] += twice
    turns[WINDOW:WINDOW + len(runs)] -= twice
    return int(np.count_nonzero(np.cumsum(turns[:-1])))


def base_measures(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text."""
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def judge_lines(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the measures of its text, base_failed and kept.

    base_failed: under 10 words, or over 20 % of them in repeated runs of
    five.  kept: not failed, and at least CONTENT of the words lie in content
    lines.  A null text has no words, and so fails.
    """
    rows = id_and_text(docs)
    model = learn_lines(rows, labels)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches):
        for batch in text_slices(batches):
            out = []
            for text in batch.column("text").to_pylist():
                measures = base_measures(text)
                failed = measures[0] < LEAST_WORDS or 100 * measures[4] > MOST_REPEATED * measures[0]
                kept = False
                if not failed:
                    features, words = features_of(text)
                    kept = bool(words @ np.array(best_labels(features, *model)) >= CONTENT * words.sum())
                out.append((*measures, failed, kept))
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")] + [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(c, pa.bool_()) for c in columns[5:]],
                names=["doc_id", *names, "base_failed", "kept"])

    return rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                           + ", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_lines(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
