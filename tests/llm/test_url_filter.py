"""URL rules against direct evaluation, and the character models on held-out made-up URLs."""

import random
import re

from revlens.llm.url_filter import filter_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("Com/de/", "block")]
LONG = "http://a.com/de/" + "x" * 600_000
URLS = [
    None, "", "no scheme", "http://", "http://org/", "http://ORG", "https://x.Example.ORG/en/12?q=/es/", "http://example.org/en/21",
    "http://myexample.org/es/", "http://a.b.com/fr/#x", "http://com/de/", "http://com/d", "ftp://é.com/fr/é", "http://a.com?x/fr/",
    "see http://b.org/ and http://a.com/de/", "http://example.org/es/\n?", "://example.org/es/", "http://.org/", "http://org./", LONG,
]


def direct(url: str | None) -> tuple:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in RULES:
        site, start = rule.split("/", 1)
        if f".{host}".endswith(f".{site.lower()}") and path.startswith(f"/{start}"):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([*RULES, (None, "block"), ("nothing", "block"), *RULES], "rule string, verdict string")
    rows = [(i % 15, u, "x", 1.5) for i, u in enumerate(URLS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, path string, site double")  # clashing names
    found = filter_urls(pages, rules).collect()
    assert sorted((r["page_id"], r["url"] or "", r["host"], r["path"], r["rule"] or "") for r in found) == sorted(
        (i, u or "", *direct(u)[:2], direct(u)[2] or "") for i, u, *_ in rows
    )
    for r in found:
        assert r["verdict"] == direct(r["url"])[3] if r["rule"] else r["verdict"] in ("allow", "block")
        assert r["url"] or r["verdict"] == "allow"


def test_without_examples_of_both_kinds_all_other_urls_pass(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://b.net/")], "page_id long, url string")
    rules = spark.createDataFrame([("org/", "block")], "rule string, verdict string")
    assert {r["page_id"]: r["verdict"] for r in filter_urls(pages, rules).collect()} == {1: "block", 2: "allow"}
    assert filter_urls(pages.limit(0), rules).collect() == []
    assert {r["verdict"] for r in filter_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_models_judge_urls_that_no_rule_fits(spark):
    r = random.Random(3)
    good, bad = ["news", "garden", "recipe", "history"], ["xxl", "pillz", "winbig", "qq9"]

    def url(words: list[str], host: str) -> str:
        return f"http://{r.choice(words)}.{host}/{r.choice(words)}-{r.choice(words)}/{r.randrange(1000)}"

    rows = [(url(good, "a"), True) for _ in range(300)] + [(url(bad, "b"), False) for _ in range(100)]
    rows += [(url(good, "net"), True) for _ in range(200)] + [(url(bad, "net"), False) for _ in range(200)]
    pages = spark.createDataFrame(rows, "url string, good boolean")
    rules = spark.createDataFrame([("a/", "allow"), ("b/", "block")], "rule string, verdict string")
    right = [(x["verdict"] == "allow") == x["good"] for x in filter_urls(pages, rules).collect() if not x["rule"]]
    assert len(right) == 400 and sum(right) >= 0.95 * 400
