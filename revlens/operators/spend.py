"""Ad spend: flatten fetched reports, map them to apps and countries, roll up per day.

Reports restate their trailing days, so only the newest fetch of an account
counts for a date. That choice is made with an aggregate of the latest fetch per
(account, date) joined back to the lines, which keeps a busy account-date from
forming one huge window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.exprs import first_nonempty, round_money
from revlens.functions.rules import exact_lookup


def spend_report_rows(reports: DataFrame) -> DataFrame:
    """One row per element of each report's `rows`, with its 0-based position."""
    return reports.select(
        "report_id", "account", "fetched_at", F.posexplode("rows").alias("line", "r")
    ).select(
        "report_id",
        F.col("line").cast("int").alias("line"),
        "account",
        "fetched_at",
        *[F.col(f"r.{c}").alias(c) for c in ("app", "day", "date", "country", "network", "network_cost")],
    )


def tracked_iso(country: Column) -> Column:
    """ISO code of a tracked country name (any case, outer spaces ignored), else NULL."""
    c = F.lower(F.trim(country))
    expr = None
    for iso, names in config.TRACKED_COUNTRIES:
        cond = c.isin(*names)
        expr = F.when(cond, F.lit(iso)) if expr is None else expr.when(cond, F.lit(iso))
    return expr


def report_date(day: Column, date: Column) -> Column:
    """First ten characters of day (else date) when they are a valid YYYY-MM-DD date."""
    text = F.substring(first_nonempty(day, date), 1, 10)
    valid = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def normalize_spend(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Map lines to app id, tracked ISO code and date; parse cost; mark unusable lines."""
    lookup = exact_lookup(rules, "spend", lambda k: F.lower(F.trim(k))).select(
        F.col("key").alias("_key"), F.col("app_id").alias("app_id")
    )
    lines = rows.withColumn("_key", F.lower(F.trim(F.col("app"))))
    mapped = lines.join(lookup, "_key", "left")
    cost = F.coalesce(F.trim(F.col("network_cost")).try_cast("decimal(18,6)"), F.lit(0).cast("decimal(18,6)"))
    return mapped.select(
        "report_id",
        "line",
        "account",
        "fetched_at",
        "app",
        "country",
        "app_id",
        tracked_iso(F.col("country")).alias("iso"),
        report_date(F.col("day"), F.col("date")).alias("date"),
        cost.alias("cost"),
    ).withColumn(
        "status",
        F.when(F.col("app_id").isNull(), F.lit("unmapped"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .otherwise(F.lit("ok")),
    )


def unmapped_spend_labels(normalized: DataFrame) -> DataFrame:
    """Distinct app labels no rule maps, with their line count and cost."""
    return (
        normalized.where(F.col("status") == "unmapped")
        .groupBy(F.col("app").alias("label"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("cost").cast("decimal(18,6)").alias("cost"))
    )


def current_lines(normalized: DataFrame) -> DataFrame:
    """Usable lines from each account's newest report that covers their date."""
    ok = normalized.where(F.col("status") == "ok")
    latest = ok.groupBy("account", "date").agg(F.max("fetched_at").alias("fetched_at"))
    return ok.join(latest, ["account", "date", "fetched_at"], "left_semi")


def spend_rollup(normalized: DataFrame, apps: DataFrame) -> DataFrame:
    """Spend per (app_id, geo, date): every line counts toward all, tracked countries toward their geo."""
    lines = current_lines(normalized)
    geo = F.explode(F.array_compact(F.array(F.lit("all"), F.col("iso"))))
    summed = (
        lines.select("app_id", "date", "cost", geo.alias("geo"))
        .groupBy("app_id", "geo", "date")
        .agg(round_money(F.sum("cost")).alias("spend_usd"))
    )
    names = apps.select("app_id", "app_name")
    return summed.join(names, "app_id", "left").select("app_id", "geo", "date", "app_name", "spend_usd")
