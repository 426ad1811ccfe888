"""Ordered label rules compiled to native expressions.

Rules are configuration rows (scope, priority, kind, keywords, label, app_id); the first match
by ascending priority wins. A short rule list is read once on the driver and turned into one CASE
expression, exact rules into a keyed lookup table. Rule lists too long for that are indexed by
fragments of their keywords and joined. No Python runs per row.

Kinds: `any` (subject contains some keyword), `all` (contains every keyword),
`prefix` (starts with some keyword), `exact` (equals some keyword).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import config


@dataclass(frozen=True)
class Rule:
    rule_id: int
    priority: int
    kind: str
    keywords: tuple
    label: str
    app_id: int | None


def load_rules(rules: DataFrame, scope: str, kinds: tuple | None = None) -> list[Rule] | None:
    """Rules of one scope in match order (priority, then rule id); None if there are too many to compile."""
    df = rules.where(F.col("scope") == scope)
    if kinds is not None:
        df = df.where(F.col("kind").isin(*kinds))
    rows = df.select("rule_id", "priority", "kind", "keywords", "label", "app_id").limit(config.COMPILED_RULES + 1).collect()
    if len(rows) > config.COMPILED_RULES:
        return None
    out = [
        Rule(r.rule_id, r.priority, r.kind, tuple(k for k in (r.keywords or []) if k is not None), r.label, r.app_id)
        for r in rows
    ]
    return sorted(out, key=lambda r: (r.priority, r.rule_id))


def rule_condition(rule: Rule, subject: Column, lower_keywords: bool = True) -> Column | None:
    """Condition under which `rule` matches `subject`; None when it can never match."""
    words = [w.lower() if lower_keywords else w for w in rule.keywords]
    if not words:
        return None
    if rule.kind == "any":
        parts = [subject.contains(w) for w in words]
        cond = parts[0]
        for p in parts[1:]:
            cond = cond | p
        return cond
    if rule.kind == "all":
        parts = [subject.contains(w) for w in words]
        cond = parts[0]
        for p in parts[1:]:
            cond = cond & p
        return cond
    if rule.kind == "prefix":
        parts = [subject.startswith(w) for w in words]
        cond = parts[0]
        for p in parts[1:]:
            cond = cond | p
        return cond
    if rule.kind == "exact":
        return subject.isin(*words)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def first_label(rules: list[Rule], subject: Column, lower_keywords: bool = True, value: str = "label") -> Column:
    """Label (or app_id) of the first matching rule; NULL when none matches."""
    expr = None
    for rule in rules:
        cond = rule_condition(rule, subject, lower_keywords)
        if cond is None:
            continue
        out = F.lit(getattr(rule, value))
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    if expr is None:
        return F.lit(None).cast("string" if value == "label" else "bigint")
    return expr


def with_label(df: DataFrame, rules: DataFrame, scope: str, subject: Column, into: str, kinds: tuple | None = None,
               lower_keywords: bool = True) -> DataFrame:
    """Add the label of the first rule of a scope that matches `subject` as column `into`; NULL when none does.

    A short rule list becomes one expression. A long one is matched by joins over the distinct
    subjects (see `match_subjects`); both give the same labels.
    """
    listed = load_rules(rules, scope, kinds)
    if listed is not None:
        return df.withColumn(into, first_label(listed, subject, lower_keywords))
    chosen = rules.where(F.col("scope") == scope)
    if kinds is not None:
        chosen = chosen.where(F.col("kind").isin(*kinds))
    asked = df.withColumn("_subject", subject)
    found = match_subjects(asked.select("_subject").distinct(), chosen, lower_keywords).withColumnRenamed("label", "_found")
    return asked.join(found, "_subject", "left").withColumn(into, F.col("_found")).drop("_subject", "_found")


FRAGMENTS = (8, 4, 2, 1)


def _fragments(text: Column, size: Column) -> Column:
    """All substrings of one size; for size 0, one empty string."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.when(size == 0, F.array(F.lit(""))).otherwise(F.transform(places, lambda at: F.substring(text, at, size)))


def match_subjects(subjects: DataFrame, rules: DataFrame, lower_keywords: bool = True) -> DataFrame:
    """The first matching rule's label of each distinct `_subject` that has one, for rule lists of any length.

    Each keyword that a subject must hold is filed under its rarest fragment of up to eight characters.
    Subjects look up their own fragments by key, and only rules found that way are tested in full.
    """
    kinds = ("any", "all", "prefix", "exact")
    unknown = rules.where(~F.col("kind").isin(*kinds)).first()
    if unknown is not None:
        raise ValueError(f"unknown rule kind {unknown['kind']!r}")
    words = F.filter("keywords", lambda k: k.isNotNull())
    words = F.transform(words, F.lower) if lower_keywords else words
    longest = F.array_max(F.transform("words", lambda k: F.struct(F.length(k).alias("size"), k.alias("word"))))["word"]
    keys = rules.withColumn("words", words).where(F.size("words") > 0).withColumn(
        "word", F.explode(F.when(F.col("kind") == "all", F.array(longest)).otherwise(F.col("words")))
    ).select("rule_id", "priority", "kind", "label", "words", "word")
    size = F.array_max(F.filter(F.array(*map(F.lit, (*FRAGMENTS, 0))), lambda k: k <= F.length("word")))
    filed = keys.withColumn("fragment", F.explode(F.array_distinct(_fragments(F.col("word"), size))))
    common = filed.groupBy("fragment").agg(F.count("*").alias("uses"))
    rarest = filed.join(common, "fragment").groupBy("rule_id", "priority", "kind", "label", "words", "word").agg(
        F.min(F.struct("uses", "fragment")).alias("rarest")
    ).withColumn("fragment", F.col("rarest.fragment"))
    own = F.array_distinct(F.flatten(F.array(*[_fragments(F.col("_subject"), F.lit(k)) for k in (*FRAGMENTS, 0)])))
    met = subjects.where(F.col("_subject").isNotNull()).withColumn("fragment", F.explode(own)).join(rarest, "fragment")
    fits = (
        F.when(F.col("kind") == "exact", F.col("_subject") == F.col("word"))
        .when(F.col("kind") == "prefix", F.startswith("_subject", "word"))
        .when(F.col("kind") == "all", F.forall("words", lambda k: F.contains(F.col("_subject"), k)))
        .otherwise(F.contains(F.col("_subject"), F.col("word")))
    )
    first = met.where(fits).groupBy("_subject").agg(F.min(F.struct("priority", "rule_id", "label")).alias("first"))
    return first.select("_subject", F.col("first.label").alias("label"))


def exact_lookup(rules: DataFrame, scope: str, normalize=None) -> DataFrame:
    """(key, label, app_id) per keyword of the exact rules of one scope; lowest priority wins.

    `normalize` maps the keyword column to its lookup key (default: as is).
    The result has one row per distinct key. It is marked for broadcast while it is small; a longer
    one is left to the planner like any other table.
    """
    key = F.col("keyword") if normalize is None else normalize(F.col("keyword"))
    best = F.min(F.struct("priority", "rule_id", "label", "app_id"))
    kw = F.explode(F.col("keywords")).alias("keyword")
    df = rules.where(F.col("scope") == scope).select("rule_id", "priority", "label", "app_id", kw)
    small = df.limit(config.BROADCAST_RULE_KEYS + 1).count() <= config.BROADCAST_RULE_KEYS
    found = (
        df.where(F.col("keyword").isNotNull())
        .withColumn("key", key)
        .groupBy("key")
        .agg(best.alias("r"))
        .select("key", F.col("r.label").alias("label"), F.col("r.app_id").alias("app_id"))
    )
    return F.broadcast(found) if small else found
