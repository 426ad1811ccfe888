"""URL filter: rules where there are any, else a character model of the URLs that rules decide.

A rule is a host with the start of a path; it covers the host and all its subdomains,
and the longest rule that fits wins. URLs that no rule fits are judged by how they read:
two variable-order Markov models, one of accepted and one of rejected URLs, give each
byte a probability after its last bytes, shorter contexts filling in for rarer long
ones (Witten-Bell smoothing). The difference of both log-likelihoods per byte is
compared with a cut that separates rule-decided URLs best that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
STEP_BYTES = 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _host_and_parents(host: Column) -> Column:
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct (host, path) that has one: host, path, rule, verdict.

    `rules` has rule (host, slash, start of path) and verdict. Hosts find the lengths of their
    rules' paths, then that much of the URL's path finds the rule, both by key, so a host
    with very many rules costs no more than a few lookups a URL. Of rules that are listed with both
    verdicts, `block` counts.
    """
    rules = rules.where(F.col("rule").contains("/")).groupBy("rule").agg(F.max("verdict").alias("verdict")).select(
        "rule", "verdict", F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER).alias("site"),
        F.expr("substring(rule, instr(rule, '/'))").alias("start"),
    )
    lengths = rules.groupBy("site").agg(F.collect_set(F.length("start")).alias("lengths"))
    sites = urls.select("host", "path").distinct().withColumn("site", F.explode(_host_and_parents(F.col("host"))))
    starts = sites.join(lengths, "site").withColumn("length", F.explode("lengths")).where(F.col("length") <= F.length("path"))
    found = starts.withColumn("start", F.expr("substring(path, 1, length)")).join(rules, ["site", "start"])
    best = F.max(F.struct(F.length("rule").alias("length"), F.length("site").alias("site"), "rule", "verdict"))
    return found.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def _contexts(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the `order` bytes before it as one number, and which text it belongs to."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(b"\0" * order + t for t in texts), np.uint8).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes + order)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes + order) - sizes - order, sizes + order)
    grams = data.copy()
    for back in range(1, order + 1):
        grams[back:] += data[:-back] << (8 * back)
    return grams[place >= order], text[place >= order]


class MarkovModel:
    """Byte probabilities after up to `order` bytes of context, learned from whole texts."""

    def __init__(self, texts: list[bytes], order: int = ORDER):
        grams, _ = _contexts(texts, order)
        self.order, self._levels = order, []
        for size in range(order + 1):
            strings, counts = np.unique(grams & (256 ** (size + 1) - 1), return_counts=True)
            contexts, at = np.unique(strings >> 8, return_inverse=True)
            self._levels.append((strings, counts, contexts, np.bincount(at, counts), np.bincount(at)))

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        chance = np.full(len(grams), 1 / 256)
        for size, (strings, counts, contexts, total, distinct) in enumerate(self._levels):
            wanted = grams & (256 ** (size + 1) - 1)
            c = np.minimum(np.searchsorted(contexts, wanted >> 8), len(contexts) - 1)
            s = np.minimum(np.searchsorted(strings, wanted), len(strings) - 1)
            n = np.where(strings[s] == wanted, counts[s], 0)
            smoothed = (n + distinct[c] * chance) / (total[c] + distinct[c])
            chance = np.where(contexts[c] == wanted >> 8, smoothed, chance)
        return np.log(chance)


@dataclass
class UrlModel:
    """Models of accepted and rejected URLs and the cut between them."""

    allowed: MarkovModel
    blocked: MarkovModel
    cut: float = 0.0

    def score(self, urls: list[str | None]) -> np.ndarray:
        """Log-likelihood per byte as an accepted URL minus that as a rejected one; 0 without text.

        URLs go through in steps of bounded size; one that is longer than a step is read in pieces.
        """
        texts = [(u or "").encode() for u in urls]
        pieces = [(i, t[at : at + STEP_BYTES]) for i, t in enumerate(texts) for at in range(0, len(t), STEP_BYTES)]
        total = np.zeros(len(texts))
        steps = np.cumsum([len(t) for _, t in pieces]) // STEP_BYTES
        for step in np.unique(steps):
            owner, some = zip(*pieces[np.searchsorted(steps, step) : np.searchsorted(steps, step, "right")], strict=True)
            grams, text = _contexts(list(some), self.allowed.order)
            gain = self.allowed.log_probability(grams) - self.blocked.log_probability(grams)
            np.add.at(total, np.array(owner), np.bincount(text, gain, len(some)))
        return total / np.maximum([len(t) for t in texts], 1)


def learn(labelled: DataFrame, per_verdict: int = 20_000) -> UrlModel | None:
    """Fit the models on URLs with a verdict; None unless both verdicts occur.

    A bounded sample is enough: about `per_verdict` distinct URLs of each verdict, chosen by
    a hash of the URL. Four fifths of them teach the models, the rest sets the cut, where
    the shares of wrongly judged URLs of both verdicts are smallest together.
    """
    known = labelled.where(F.col("url") != "").select("url", "verdict").distinct()
    sizes = {r["verdict"]: r["count"] for r in known.groupBy("verdict").count().collect()}
    if not sizes.get("allow") or not sizes.get("block"):
        return None
    chance = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("verdict") == "allow", per_verdict / sizes["allow"]).otherwise(per_verdict / sizes["block"])
    sample = known.where(chance < share).orderBy("url").toPandas()
    if sample["verdict"].nunique() < 2:
        return None
    urls, good = sample["url"].tolist(), (sample["verdict"] == "allow").to_numpy()
    unseen = np.zeros(len(urls), bool)
    for side in (good, ~good):
        unseen[np.flatnonzero(side)[4::5]] = True
    models = [MarkovModel([u.encode() for u, s in zip(urls, side & ~unseen, strict=True) if s]) for side in (good, ~good)]
    model = UrlModel(*models)
    if (unseen & good).any() and (unseen & ~good).any():
        asked = np.flatnonzero(unseen)
        scores, right = model.score([urls[i] for i in asked]), good[asked]
        order = np.argsort(scores, kind="stable")
        scores, right = scores[order], right[order]
        # Errors when everything before a place is rejected and the rest accepted.
        errors = np.append(0, np.cumsum(right) / right.sum()) + np.append(np.cumsum(~right[::-1])[::-1], 0) / (~right).sum()
        edges = np.concatenate([[scores[0] - 1], (scores[1:] + scores[:-1]) / 2, [scores[-1] + 1]])
        model.cut = float(edges[np.flatnonzero(errors == errors.min())].mean())
    return model


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", per_verdict: int = 20_000) -> DataFrame:
    """Add host, path, rule, verdict (`allow` or `block`) and url_score to `pages`; columns of these names are replaced.

    NULL and empty URLs have nothing against them and are allowed. So is every URL that no rule fits
    while the rules do not decide URLs both ways, since there is nothing to learn from.
    """
    pages = pages.drop(*[c for c in ("host", "path", "rule", "verdict", "url_score") if c != url])
    located = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    ruled = located.join(longest_rules(located, rules), ["host", "path"], "left")
    model = learn(ruled.where(F.col("verdict").isNotNull()).select(F.col(url).alias("url"), "verdict"), per_verdict)
    if model is None:
        score, cut = F.lit(0.0), 0.0
    else:
        sent, cut = pages.sparkSession.sparkContext.broadcast(model), model.cut

        @F.pandas_udf("double")
        def score_of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in parts:
                yield pd.Series(sent.value.score(part.tolist()))

        score = score_of(F.col(url))
    reads_well = (F.col("url_score") >= cut) | (F.coalesce(F.col(url), F.lit("")) == "")
    verdict = F.coalesce("verdict", F.when(reads_well, "allow").otherwise("block"))
    return ruled.withColumn("url_score", score).withColumn("verdict", verdict).select(
        *pages.columns, "host", "path", "rule", "verdict", "url_score"
    )
