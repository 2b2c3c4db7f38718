import random
from collections import Counter
from math import comb

import numpy as np
from millstone.llm.line_labels import base_measures, judge_lines
from millstone.llm.main_text import extract_main_text, main_text
from millstone.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards
from millstone.llm.url_rules import RULES, UNWANTED, judge_urls, read_rules

# All texts, pages and labels are made up for these tests.


def test_shards_are_even_and_hold_every_row(spark):
    docs = spark.createDataFrame([(i % 990, "é" * (i % 5)) for i in range(1000)] + [(None, None)], "doc_id long, text string").repartition(7)
    rows = shuffle_into_shards(spark, docs).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 1001 and len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert shuffle_into_shards(spark, docs.limit(0)).count() == 0


def test_longest_rule_decides(spark):
    urls = ["http://WWW.Example.org/es/1", "https://example.org/en/17?x", "https://a.org/", "https://a.org", "ftp://x.com/fr/", "http://x.com/de/9",
            "http://casino-win.example.net/", "http://notexample.org/es/", None, "no url", "http://x.net/de/", "http://b.com#/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, UNWANTED).collect()}
    assert got == {0: ("www.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/17", "example.org/en/1", "block"),
                   2: ("a.org", "/", "org/", "allow"), 3: ("a.org", "", None, "allow"), 4: ("x.com", "/fr/", "com/fr/", "allow"),
                   5: ("x.com", "/de/9", "com/de/", "block"), 6: ("casino-win.example.net", "/", None, "block"),
                   7: ("notexample.org", "/es/", "org/", "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
                   10: ("x.net", "/de/", None, "allow"), 11: ("b.com", "", None, "allow")}


def test_thousands_of_rules_like_trying_each(spark):
    rng = random.Random(12)
    name = lambda: "".join(rng.choices("abcd", k=rng.randint(1, 3)))
    host = lambda: rng.choice([".", "-"]).join(name() for _ in range(rng.randint(1, 3)))
    made = [(rng.choice([host(), f"{host()}/{name()}", f"{host()}/", f"word:{name()}", f"*{host()}", f"{host()}*/{name()}"]), rng.choice(["allow", "block"]))
            for _ in range(3000)]
    rules = read_rules(spark.createDataFrame(made + [(None, "allow"), ("x.y", None), ("x.z", "maybe")], "pattern string, verdict string"))
    assert len(rules) == len(set(made))
    urls = [f"http://{host()}.{name()}/{name()}/{name()}" for _ in range(400)]
    urls += urls[:50]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    tests = [(r, r.regex()) for r in sorted(rules, key=lambda r: -len(r.pattern))]
    for i, url in enumerate(urls):
        first = next((r for r, t in tests if t.match(url[len("http://"):])), None)
        assert got[i] == ((first.pattern, first.verdict) if first else (None, "allow"))
    assert sum(r is None for r, _ in got.values()) < 200 and judge_urls(pages.limit(0), rules).count() == 0


def test_counts_per_shard_follow_the_law():
    rng = np.random.default_rng(4)
    for good, bad, sample in [(7, 5, 6), (40, 400, 30), (3, 0, 2), (0, 9, 4), (500, 500, 1000)]:
        draws = np.array([hypergeometric(rng, good, bad, sample) for _ in range(4000)])
        odds = np.array([comb(good, k) * comb(bad, sample - k) / comb(good + bad, sample) for k in range(sample + 1)])
        assert np.abs(np.bincount(draws, minlength=sample + 1) / 4000 - odds).max() < 0.04
    sizes = [10 ** 10, 3, 0, 2 * 10 ** 9 + 1]
    matrices = np.array([communication_matrix(sizes, 16, seed) for seed in range(40)])
    assert (matrices >= 0).all() and (matrices.sum(axis=2) == sizes).all()
    columns = matrices.sum(axis=1)
    assert (columns.max(axis=1) - columns.min(axis=1) <= 1).all()
    total = sum(sizes)
    expected = (sizes[3] / 16 * (15 / 16) * (1 - sizes[3] / total)) ** 0.5
    assert 0.85 < matrices[:, 3].std() / expected < 1.15


def test_article_without_its_surroundings(spark):
    long = "This sentence, which is long enough, belongs to the article &amp; stays"
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>{long}</div>"
            f"<article><h1>Head  line</h1><p>{long}<br>here<p><b>{long}</b></p><script>var x='</p>'</script><p>End.</p></article>"
            f"<div id=comments><p>{long}</p></div><footer>&copy; F</footer></body></html>")
    text = long.replace("&amp;", "&")
    assert main_text(page) == f"Head line\n{text} here\n{text}\nEnd."
    assert [main_text(x) for x in ("", "<", "<p", "<!-- x", "<a " * 1000, "<div>" * 3000)][0] == ""
    pages = spark.createDataFrame([(1, None, None), (2, "u", "")], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).collect()] == ["", ""]


def test_paragraphs_stay_whole():
    long = "This sentence, which is long enough, belongs to the article"
    for mark in ("<svg viewBox='0 0 1 1'><path d='M0'/><text>no</text></svg>", "<script>x = '<p>'</script>", "<button>Buy</button>", "<meta itemprop=x>",
                 "<my-icon>", "<svg/>", "<span hidden>no</span>", "<span style='display: none'>no <span>no</span> no</span>", "<select><option>1</select>",
                 "<video src=x>no video</video>", "<!-- no -->"):
        page = f"<body><article><p>{long}</p><p>Rated {mark} five stars, says {long}</p></article></body>"
        assert main_text(page) == f"{long}\nRated five stars, says {long}", mark
    for attribute in ("hidden", "hidden=''", "style='color: red; display:none'", 'class=x style="visibility : hidden"'):
        assert main_text(f"<body><article><p>{long}</p><p {attribute}>{long} no</p><div {attribute}><p>{long} no</p></div></article></body>") == long
    assert main_text(f"<body><article><p class='overflow-hidden hidden-xs' title='none hidden'>{long}</p></article></body>") == long


def test_long_attribute_values_are_no_text():
    long = "This sentence, which is long enough, belongs to the article"
    value = "<div class=share><p>Markup in a value, which is no text of the page</p></div> > " * 200
    page = f"<body><article data-page='{value}'><p>{long}</p><img src=\"{value}\"><p title='{value}'>{long} too</p></article></body>"
    assert main_text(page) == f"{long}\n{long} too"
    assert main_text(page.replace("<article", "<div").replace("</article", "</div")) == f"{long}\n{long} too"
    assert main_text(f'<body><p>{long}</p><p title="never closed>{long} too</p></body>') == f"{long}\n{long} too"


def test_wrappers_named_after_a_sidebar_keep_the_article():
    long = "This sentence, which is long enough, belongs to the article"
    beside = "<div class='sidebar'><p>Another sentence, which is long enough, stands beside it</p></div>"
    for tag in ("article", "main", "div"):
        page = f"<body><div class='content-sidebar-wrap'><div class='has-sidebar'><{tag}><p>{long}</p><p>{long} too</p></{tag}>{beside}</div></div></body>"
        assert main_text(page) == f"{long}\n{long} too"
    comments = f"<div id='comments'>{f'<article class=comment><p>{long}, says a reader</p></article>' * 9}</div>"
    assert main_text(f"<body><article><p>{long}</p><p>{long} too</p></article>{comments}</body>") == f"{long}\n{long} too"
    assert main_text(f"<body><main><div class='has-menu'><p>{long}</p><p>{long} too</p></div></main></body>") == f"{long}\n{long} too"


def test_sections_of_an_article_stay_together():
    long = "This sentence, which is rather long, belongs to the first, second or third section, and it goes on, and on, and on"
    for tag in ("article", "main"):
        page = (f"<body><{tag}><h1><a href='#'>Head line</a></h1><section>{f'<p>{long}</p>' * 5}</section><section><h2>More</h2><p>A short one.</p></section>"
                f"<ul><li><a href='/'>Another page</a></li></ul></{tag}><div><p>Beside it.</p></div></body>")
        assert main_text(page) == "\n".join(["Head line", *[long] * 5, "More", "A short one."])


def test_measures_and_verdict(spark):
    assert base_measures("a b c d e x a b c d e\n#é|\n#é|\n \n") == (13, 17, 4, 1, 10)
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choices("aeiorstln", k=5)) for _ in range(12)) + "."
    good = ["\n".join(line() for _ in range(4)) for _ in range(60)]
    bad = [g.replace(" ", "%%% ") for g in good]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(500, None), (501, "few words"), (502, "spam " * 5000)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 2], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_lines(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect() if r.kept}
    assert kept == set(range(60))
