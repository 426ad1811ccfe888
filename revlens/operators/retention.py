"""How long subscriptions keep paying, and which ones are about to stop."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.exprs import is_true, ts_lit
from revlens.operators.subscriptions import anchors_view, is_annual, role_columns, unique_events


def renewal_survival(facts: DataFrame, params: config.Params = config.Params()) -> DataFrame:
    """Share of paying subscriptions that reach each renewal, per app and plan.

    A subscription is due for renewal k when it made that payment, or when it stopped at k payments
    and the last one has run out. One whose paid time still runs is neither renewed nor lost, so
    young subscriptions count only as far as they have come (a product-limit estimate).

    Subscriptions are counted by their number of payments first; everything after that
    works on those few counts.
    """
    subs = anchors_view(facts, params.tz, ("all",), True, ("payments", "last_paid_expiry"))
    ended = is_true(F.col("last_paid_expiry") <= ts_lit(params.as_of))
    counts = subs.groupBy("app_id", "plan", "payments").agg(F.count("*").alias("subs"), F.count_if(ended).alias("ended"))
    steps = counts.groupBy("app_id", "plan").agg(F.explode(F.sequence(F.lit(1).cast("bigint"), F.max("payments"))).alias("payments"))
    key = Window.partitionBy("app_id", "plan")  # one row per number of payments
    later = key.orderBy("payments").rowsBetween(1, Window.unboundedFollowing)
    filled = steps.join(counts, ["app_id", "plan", "payments"], "left").withColumn("renewed", F.coalesce(F.sum("subs").over(later), F.lit(0)))
    due = filled.withColumn("due", F.col("renewed") + F.coalesce("ended", F.lit(0))).where(F.col("due") > 0)
    share = F.product(F.col("renewed") / F.col("due")).over(key.orderBy("payments").rowsBetween(Window.unboundedPreceding, 0))
    return due.select("app_id", "plan", F.col("payments").cast("int").alias("renewal"), "due", "renewed", share.alias("survival"))


RISK_CUT = datetime(2024, 6, 1, tzinfo=timezone.utc)
# What is known of a subscription at a cut, from most to least telling.
SIGNS = ("left", "unpaid", "annual", "payments", "app_id")


def renewals_due(events: DataFrame, cuts: list[datetime], due_days: int = 7, outcome_days: int = 28) -> DataFrame:
    """Subscriptions whose paid time ends within `due_days` of a cut, with their signs before it and what followed.

    `churned`: no payment within `outcome_days` of the cut. Only later events decide it; all else comes from events before the cut.
    """
    roles = role_columns()
    rows = unique_events(events).select("app_id", "otid", "ts", "purchased_at", "expiration_at", "product_id", *[c.alias(n) for n, c in roles.items()])
    each = F.explode(F.array(*map(ts_lit, cuts))).alias("cut")
    rows = rows.select("*", each).where(F.col("ts") < F.col("cut") + F.make_dt_interval(F.lit(outcome_days)))
    before = F.col("ts") < F.col("cut")
    last = lambda sign: F.max(F.when(before & F.col(sign), F.col("ts")))
    per_cut = rows.groupBy("app_id", "otid", "cut").agg(
        F.max(F.when(before & F.col("paid"), F.col("expiration_at"))).alias("ends"), last("paid").alias("paid_at"),
        last("cancel").alias("cancel_at"), last("billing").alias("billing_at"),
        F.count_if(before & F.col("paid")).alias("payments"),
        F.bool_or(before & F.col("paid") & is_annual(F.col("product_id"))).alias("annual"),
        (~F.bool_or(~before & F.col("paid"))).alias("churned"),
    )
    due = (F.col("ends") >= F.col("cut")) & (F.col("ends") < F.col("cut") + F.make_dt_interval(F.lit(due_days)))
    return per_cut.where(due).select(
        "app_id", "otid", "cut", "churned",
        is_true(F.col("cancel_at") >= F.col("paid_at")).alias("left"), is_true(F.col("billing_at") >= F.col("paid_at")).alias("unpaid"),
        is_true(F.col("annual")).alias("annual"), F.least(F.floor(F.log2("payments")), F.lit(5)).alias("payments"),
    )


def churn_risk(events: DataFrame, cut: datetime = RISK_CUT, lessons: int = 12, weight: float = 20.0) -> DataFrame:
    """Risk that subscriptions due for renewal in the week from `cut` make no payment within 28 days.

    Learned from the same question at `lessons` earlier weeks whose outcome was known before the
    cut. The risk is the share that churned among subscriptions with the same signs; each further sign refines the
    share of the signs before it, which counts as much as `weight` subscriptions.
    """
    past = [cut - timedelta(days=28 + 7 * k) for k in range(lessons)]
    asked = renewals_due(events, [cut, *past])
    known, now = asked.where(F.col("cut") < ts_lit(cut)), asked.where(F.col("cut") == ts_lit(cut))
    totals = known.groupBy(*SIGNS).agg(F.count("*").alias("n"), F.count_if("churned").alias("lost"))
    whole = totals.agg(F.sum("n").alias("n"), F.sum("lost").alias("lost")).first()
    share: Column = F.lit(whole["lost"] / whole["n"] if whole["n"] else 0.5)
    scored = now
    for k in range(1, len(SIGNS) + 1):
        counts = totals.groupBy(*SIGNS[:k]).agg(F.sum("n").alias(f"n_{k}"), F.sum("lost").alias(f"lost_{k}"))
        scored = scored.join(counts, list(SIGNS[:k]), "left")
        n, lost = (F.coalesce(f"{c}_{k}", F.lit(0)) for c in ("n", "lost"))
        share = (lost + weight * share) / (n + weight)
    return scored.select("app_id", "otid", share.alias("risk"), "churned")
