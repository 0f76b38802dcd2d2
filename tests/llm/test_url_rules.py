"""URL parsing and rules on hand-made URLs; mined rules on URLs with a planted pattern."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from randflow.llm.url_rules import UrlRule, judge_urls, url_host, url_path, url_terms

RULES = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block")]


def test_longest_rule_wins(spark):
    cases = [
        (1, "https://a.Example.ORG/es/5?x#y", "a.example.org", "/es/5", "example.org/es/", "block"),
        (2, "http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        (4, "http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        (5, "http://example.org?es/1", "example.org", "", None, "allow"),
        (6, None, "", "", None, "allow"), (7, "no scheme", "", "", None, "allow"),
        (8, "x://É.org/a://b", "É.org", "/a://b", "org/", "allow")]
    pages = spark.createDataFrame([(c[0], c[1], "z") for c in cases], "page_id long, url string, host string")
    got = judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict").orderBy("page_id").collect()
    assert [tuple(r) for r in got] == [(c[0], *c[2:]) for c in cases]


def test_mined_rules_judge_urls_without_a_rule(spark):
    rows = [(i, f"http://s{i % 7}.example.{'org' if i % 2 else 'net'}/{'es' if i % 3 else 'en'}/9{i}") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = judge_urls(pages, RULES).where("rule is null").collect()
    assert len(got) == 200
    assert all(r.verdict == ("block" if "/es/" in r.path else "allow") and r.mined for r in got)


def test_a_pattern_deep_in_the_path_decides(spark):
    steps = ["news", "ads"]
    rows = [(i, f"http://h{i}.example.org/{'es' if i % 2 else 'fr'}/{i % 11}/{steps[i % 2]}/{i}?id={i}") for i in range(300)]
    rows += [(1000 + i, f"ftp://x{i}.net/a{i}/b{i}/{steps[i % 2]}/c") for i in range(40)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), [
        UrlRule("org", "/fr/", "allow"), UrlRule("org", "/es/", "block")]).where("page_id >= 1000").collect()
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") and r.mined for r in got)


def test_mined_verdicts_equal_brute_force(spark):
    # Random URLs made up for the test; all combinations of their parts are counted.
    rng, rows = random.Random(7), []
    for i in range(400):
        host = rng.choice(["a.b", "b", "c.a"]) + rng.choice([".org", ".org", ".net"])
        rows.append((i, f"s://{host}/{rng.choice(['x', 'y'])}/{rng.choice(['u', 'v', 'w'])}?{rng.choice(['k=1', 'k=2&m=1', ''])}"))
    rows += [(None, rows[3][1]), rows[5], rows[5]]
    rules = [UrlRule("org", "/x/", "allow"), UrlRule("org", "/x/u", "block"), UrlRule("b.org", "/y/", "block")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    terms = pages.select("url", url_terms(F.col("url"), url_host(F.col("url")), url_path(F.col("url"))).alias("t")).distinct()
    terms = {r.url: frozenset(r.t) for r in terms.collect()}
    got = judge_urls(pages, rules, support=0.05, confidence=0.7).collect()
    pairs = {r.page_id: r for r in got}
    listed = [(terms[url], pairs[i].verdict) for i, url in rows if pairs[i].rule]
    sets = {frozenset(c) for t, _ in set(listed) for n in range(1, len(t) + 1) for c in combinations(sorted(t), n)}
    found = {}
    for chosen in sets:
        own = [verdict for t, verdict in listed if chosen <= t]
        for verdict in set(own):
            if own.count(verdict) >= 0.05 * len(listed) and own.count(verdict) >= 0.7 * len(own):
                found[chosen, verdict] = (own.count(verdict) / len(own), own.count(verdict), verdict)
    assert len(got) == len(rows) and found
    for i, url in rows:
        if not pairs[i].rule:
            best = max((rank for (chosen, _), rank in found.items() if chosen <= terms[url]), default=(0, 0, "allow"))
            assert pairs[i].verdict == best[2]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
