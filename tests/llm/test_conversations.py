import hashlib
import heapq
import random
import re

import pytest

from millstone.llm import conversations
from millstone.llm.conversations import Costs, Repair, Trail, audit_conversations, comes_before, repaired_turns

# All turns are made up for these tests.


def cheapest(turns, costs):
    """Try edits in the order of cost and initials until the roles are in order: (cost, audit, repaired lines)."""
    heap, seen = [(0, "", 0, ())], set()
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
        if (i, audit) in seen or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add((i, audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + costs.insert, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            role, text, unusable, truncated = turns[i]
            heapq.heappush(heap, (cost + costs.delete, audit + "D", i + 1, out))
            if not unusable:
                stay = cost + costs.truncated * truncated
                heapq.heappush(heap, (stay, audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (stay + costs.rerole, audit + "R", i + 1, (*out, (new, text))))
    raise AssertionError


@pytest.mark.parametrize("settle", [1, 3, 1024])
@pytest.mark.parametrize("costs", [Costs(), Costs(2, 2, 1, 3), Costs(1, 4, 2, 0), Costs(3, 9, 4, 1)])
def test_repair_against_trying_all_edits(monkeypatch, costs, settle):
    monkeypatch.setattr(conversations, "SETTLE", settle)
    rng = random.Random(settle)
    for _ in range(60):
        turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), str(i), rng.random() < .2, rng.random() < .2)
                 for i in range(rng.randint(0, 6))]
        repair = Repair(costs)
        for role, text, unusable, truncated in turns:
            repair.add(role.encode(), text.encode(), unusable, truncated)
        cost, audit, lines = cheapest(turns, costs)
        assert repair.result() == (cost, audit, hashlib.sha256(lines.encode()).hexdigest())


@pytest.mark.parametrize("prime", [conversations.PRIME, 3, 1])
def test_trails_are_compared_like_strings_even_if_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(conversations, "PRIME", prime)
    rng = random.Random(prime)
    trails = [Trail()]
    for _ in range(300):
        trails.append(Trail(rng.choice("DK"), rng.choice(trails[-20:])))
    for _ in range(3000):
        a, b = rng.choice(trails), rng.choice(trails)
        assert comes_before(a, b) == (a.text() < b.text())


def plain_audit(rows):
    """Faults of one conversation: rows of (turn, role, text)."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, turns = set(), [], []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role, text, faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = cheapest(turns, Costs())
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), lines


def test_audits_and_repaired_turns(spark):
    rng = random.Random(6)
    texts = ["Is it?", "It is.", "It is. \n", "cut off", "", " \t", "é.", "\xa0", None, "No!"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "söt", None]), rng.choice(texts), 0)
            for c in [*range(60), None] for _ in range(rng.randint(1, 7))]
    rows += rows[:30]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit int")
    expected = spark.createDataFrame([(5,), (77,), (77,)], "conv_id long")
    audits = audit_conversations(turns, expected)
    repaired = {}
    for r in sorted(repaired_turns(turns, audits).collect(), key=lambda r: r.turn):
        assert r.turn == len(repaired.setdefault(r.conv_id, []))
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert set(got) == {r[0] for r in rows} | {77} and audits.count() == len(got)
    assert got.pop(77) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for c, row in got.items():
        want, lines = plain_audit([r[1:4] for r in rows if r[0] == c])
        assert row == (*want, hashlib.sha256(lines.encode()).hexdigest())
        assert "\n".join(repaired.get(c, [])) == lines


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert audit_conversations(none).count() == 0 and repaired_turns(none, audit_conversations(none)).count() == 0
