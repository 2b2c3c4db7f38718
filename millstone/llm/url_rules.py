"""Allow or block web addresses by pattern rules, without trying every rule on every address.

Each rule is filed under one literal word that any address it fits must
contain: the one that is rarest among all addresses.  An address looks up its
own words, and only the rules found there run their regular expression.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.session import load_table

WORD = re.compile(r"[a-z0-9]+")
ALONE = "word:"
LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass(frozen=True)
class Rule:
    """``example.org/en/`` fits that host, its subdomains, and paths that begin so.

    Without a slash any path will do.  In the host, ``*`` stands for any characters.
    ``word:bets`` fits hosts in which that word stands alone, as in ``free-bets.net``.
    """

    pattern: str
    verdict: str

    def regex(self) -> re.Pattern:
        if self.pattern.startswith(ALONE):
            return re.compile(rf"(?:[^/]*[^a-z0-9/])?{re.escape(self.pattern[len(ALONE):])}(?![a-z0-9])")
        host, slash, path = self.pattern.partition("/")
        host = "[^/]*".join(map(re.escape, host.split("*")))
        return re.compile(rf"(?:[^/]*\.)?{host}" + (re.escape(slash + path) if slash else "(?=/|$)"))

    def words(self) -> list[str]:
        """Words that stand whole in every address the rule fits."""
        text = f" {self.pattern.lower().removeprefix(ALONE)}" + ("*" if "/" in self.pattern else " ")
        return [m[0] for m in WORD.finditer(text) if "*" not in (text[m.start() - 1], text[m.end()])]


RULES = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
         Rule("com/fr/", "allow"), Rule("com/de/", "block")]
#: For what RULES leave open: words in host names that say what they push (gambling, sex, drugs, loans, pirated goods, advertising).
UNWANTED = [Rule(f"{ALONE}{w}", "block") for w in (
    "casino casinos poker slots jackpot roulette blackjack bet bets betting sportsbet bingo lottery adult porn porno xxx sex sexcam camgirls escort escorts "
    "hentai nude pill pills viagra cialis levitra steroids payday fastcash replica replicas warez keygen cracks torrent torrents spam ads ad adserver "
    "adservice popunder clickfarm").split()]


def read_rules(table: DataFrame) -> list[Rule]:
    """Rules from a table with columns pattern and verdict (allow or block); null ones are left out.

    Every task holds all rules, a few hundred bytes each.
    """
    rows = table.select("pattern", "verdict").where("pattern IS NOT NULL AND verdict IN ('allow', 'block')").distinct()
    return [Rule(r.pattern, r.verdict) for r in rows.orderBy("pattern", "verdict").collect()]


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(LOWER), re.match(r"[^?#]*", rest[len(host):])[0]


def words_of(host: str, path: str) -> set[str]:
    return set(WORD.findall(f"{host}{path}".lower()))


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: list[Rule] = (), key: str = "page_id") -> DataFrame:
    """Per row of ``pages``: its key, host, path, the rule that decided and the verdict.

    Of the ``rules`` that fit an address the longest wins, of equals the
    first.  If none does, ``rule`` is null, and the verdict is that of the
    longest fitting rule of ``otherwise``, or else ``allow``.  An address that
    is null or lacks ``://`` has an empty host and path.
    """
    rows = pages.select(F.col(key).alias("key"), F.col("url").cast("string").alias("url"))
    ranked = [(own, -len(r.pattern), i, r) for own, group in enumerate((rules, otherwise)) for i, r in enumerate(group)]
    ranked.sort(key=lambda x: x[:3])
    wanted = {w for *_, r in ranked for w in r.words()}

    def count(batches):
        seen = Counter()
        for batch in batches:
            for url in batch.column("url").to_pylist():
                seen.update(words_of(*split_url(url)) & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    often = Counter({r.word: r.n for r in rows.select("url").mapInArrow(count, "word string, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")).collect()})  # at most the words of the rules
    filed = defaultdict(list)
    for place, (own, _, _, rule) in enumerate(ranked):
        filed[min(rule.words(), key=lambda w: (often[w], w), default="")].append((place, own, rule))

    def judge(batches):
        test = cache(Rule.regex)  # a rule is compiled when an address first leads to it
        for batch in batches:
            out = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                found = sorted((x for w in ({""} | words_of(host, path)) & filed.keys() for x in filed[w]), key=lambda x: x[0])
                best = next((x for x in found if test(x[2]).match(host + path)), None)
                out.append((host, path, best[2].pattern if best and not best[1] else None, best[2].verdict if best else "allow"))
            columns = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("key")] + [pa.array(c, pa.string()) for c in columns],
                                             names=["key", "host", "path", "rule", "verdict"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(judge, f"key {kind}, host string, path string, rule string, verdict string").withColumnRenamed("key", key)


def page_verdicts(spark: SparkSession, folder: str, otherwise: list[Rule] | None = None) -> DataFrame:
    """Allow or block the address of every page; ``otherwise`` replaces the rules for unwanted hosts."""
    return judge_urls(load_table(spark, folder, "pages"), RULES, UNWANTED if otherwise is None else otherwise)
