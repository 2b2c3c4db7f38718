import random

import pytest

from millstone.llm import piecewise
from millstone.llm.piecewise import compare_texts, edit_distance, fingerprint, fingerprint_documents, likeness


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_against_a_table():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ("".join(rng.choice("abc") + "x" for _ in range(rng.randint(0, 12))) for _ in range(2))
        assert edit_distance(a, b) == plain_distance(a[::2], b[::2])


def words(rng, n):
    return " ".join("".join(rng.choices("aeiorstln", k=rng.randint(2, 8))) for _ in range(n))


def test_edited_texts_are_near_and_others_are_not():
    rng = random.Random(2)
    for n in (30, 200, 3000, 40_000):
        a, b = words(rng, n), words(rng, n)
        edited = a[:len(a) // 2] + words(rng, 4) + a[len(a) // 2:]
        moved = a[len(a) // 8:]
        prints = [fingerprint(t.encode()) for t in (a, b, edited, moved)]
        assert likeness(prints[0], prints[2]) > 0.6 and likeness(prints[0], prints[3]) > 0.5
        assert likeness(prints[0], prints[1]) < 0.2
        assert max(map(len, prints)) < 1200


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = words(random.Random(3), 900).encode()
    whole = fingerprint(text)
    monkeypatch.setattr(piecewise, "AT_ONCE", 100)
    assert fingerprint(text) == whole


@pytest.mark.parametrize("text", ["", "a", "ab" * 50_000, " ", "é" * 7])
def test_short_and_repetitive_texts(text):
    own = fingerprint(text.encode())
    assert likeness(own, own) == 1 and len(own) < 1200
    assert 0 <= likeness(own, fingerprint(b"something else")) < 0.5


def test_odd_rows(spark):
    rows = [(1, None, "x", 1), (2, "", None, 2), (None, "one text", "one text", 3), (2, "", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint int")
    got = sorted((r.fingerprint, r.near_other) for r in compare_texts(docs, ["other"], ["doc_id"]).collect())
    assert got == sorted([("2::", 0.0), ("2::", 1.0), ("2::", 1.0), (fingerprint(b"one text"), 1.0)])
    assert fingerprint_documents(docs).columns == ["doc_id", "fingerprint"] and fingerprint_documents(docs).count() == 4
    assert fingerprint_documents(docs.limit(0)).count() == 0
