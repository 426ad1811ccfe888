"""Paying subscribers over time, paywall comparison and won-back payments.

Each report reduces the revenue log per subscription before anything is ordered
or joined, so a subscription with very many events costs no task more than its
share: aggregates combine map-side, and the one order-dependent step (the count
of payments so far) is a sliced scan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.exprs import MICROS_PER_DAY, MONEY, is_true, utc_date
from revlens.operators.running import running
from revlens.operators.subscriptions import (
    anchors_view, net_proceeds, order_key, production_revenue_events, role_columns, subscription_facts,
)

SUBSCRIPTION = ["app_id", "otid"]


def _days_active(roles: DataFrame) -> DataFrame:
    """Per subscription, the runs of days at whose end (the next UTC midnight) it was inside a paid period.

    Periods that start on the same day collapse first, so a subscription has at most
    one row per day here, however many payments it made.
    """
    first = utc_date(F.col("purchased_at"))
    # The last midnight before the expiry ends the last active day.
    last = F.date_sub(utc_date(F.timestamp_micros(F.unix_micros("expiration_at") - 1)), 1)
    periods = (
        roles.where(F.col("paid") & F.col("expiration_at").isNotNull())
        .select(*SUBSCRIPTION, first.alias("first"), last.alias("last"))
        .where("last >= first")
        .groupBy(*SUBSCRIPTION, "first")
        .agg(F.max("last").alias("last"))
    )
    before = Window.partitionBy(*SUBSCRIPTION).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*SUBSCRIPTION).orderBy("first")
    starts = F.coalesce(F.col("first") > F.date_add(F.col("reached"), 1), F.lit(True))
    return (
        periods.withColumn("reached", F.max("last").over(before))
        .withColumn("run", F.count_if(starts).over(upto))
        .groupBy(*SUBSCRIPTION, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def active_subscribers_daily(unique: DataFrame, params: config.Params = config.Params()) -> DataFrame:
    """Active subscribers per app and plan at each day's end, and who started, returned and lapsed that day.

    Days run from the app's first payment to the last complete day before `as_of`.
    """
    last_day: date = params.today - timedelta(days=1)
    roles = unique.select("*", *[c.alias(n) for n, c in role_columns().items()])
    plans = anchors_view(subscription_facts(unique, ("all",)), params.tz, ("all",), paying_only=True)
    runs = _days_active(roles).join(plans.select(*SUBSCRIPTION, "plan"), SUBSCRIPTION)
    again = F.col("run") > 1
    change = F.inline(F.array(
        F.struct(F.col("first").alias("day"), (~again).cast("int").alias("started"), again.cast("int").alias("returned"), F.lit(0).alias("lapsed")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(0).alias("started"), F.lit(0).alias("returned"), F.lit(1).alias("lapsed")),
    ))
    moves = ["started", "returned", "lapsed"]
    changes = (
        runs.select("app_id", "plan", change)
        .withColumn("plan", F.explode(F.array("plan", F.lit("all"))))
        .groupBy("app_id", "plan", "day")
        .agg(*[F.sum(m).alias(m) for m in moves])
    )
    days = (
        roles.where("paid").groupBy("app_id").agg(utc_date(F.min("purchased_at")).alias("since"))
        .where(F.col("since") <= F.lit(last_day))
        .select("app_id", F.explode(F.sequence("since", F.lit(last_day))).alias("day"))
        .withColumn("plan", F.explode(F.array(*[F.lit(p) for p in config.PLANS])))
    )
    filled = days.join(changes, ["app_id", "plan", "day"], "left").fillna(0, moves)
    so_far = Window.partitionBy("app_id", "plan").orderBy("day")
    return filled.select(
        "app_id", "plan", "day", F.sum(F.col("started") + F.col("returned") - F.col("lapsed")).over(so_far).alias("active"), *moves
    )


def _share(part: Column, whole: Column) -> Column:
    return part.cast("double") / whole


def paywall_revenue(events: DataFrame) -> DataFrame:
    """What the subscriptions that each paywall started were worth.

    A subscription belongs to the paywall of its earliest initial purchase,
    whatever it buys later. Trials still running count as not converted.
    """
    columns = ["event_id", *SUBSCRIPTION, "name", "purchased_at", "period_type", "paywall_id", "is_trial_conversion",
               "is_refund", "cancel_reason", "proceeds"]
    unique = production_revenue_events(events).select(*columns).distinct()
    first = F.when(F.col("name") == "initial_purchase", order_key())
    subscriptions = unique.groupBy(*SUBSCRIPTION).agg(
        F.min_by("paywall_id", first).alias("paywall_id"),
        is_true(F.lower(F.min_by("period_type", first)) == "trial").alias("trial"),
        is_true(F.bool_or((F.col("name") == "renewal") & is_true(F.col("is_trial_conversion")))).alias("converted"),
        F.bool_or(role_columns()["paid"]).alias("payer"),
        F.bool_or(is_true(F.col("is_refund"))).alias("refunded"),
        net_proceeds().alias("net"),
    )
    return (
        subscriptions.where(F.col("paywall_id") > 0)
        .groupBy("app_id", "paywall_id")
        .agg(
            F.count("*").alias("starts"),
            F.count_if("trial").alias("trials"),
            F.count_if(F.col("trial") & F.col("converted")).alias("converted"),
            F.count_if("payer").alias("payers"),
            F.count_if("refunded").alias("refunded"),
            F.sum("net").cast(MONEY).alias("net"),
        )
        .withColumn("net_per_start", _share(F.col("net"), F.col("starts")))
    )


def payment_recovery(unique: DataFrame) -> DataFrame:
    """Failed payments per app and month, how many were won back, how soon and for how much.

    Payments split a subscription's events into stretches. The first billing issue
    of a stretch is a failure; the payment that ends the stretch recovers it.
    """
    roles = role_columns()
    events = unique.select(
        *SUBSCRIPTION, "ts", "event_id", "proceeds", roles["paid"].alias("paid"), roles["billing"].alias("billing")
    ).where(F.col("paid") | F.col("billing"))
    counted = running(events, SUBSCRIPTION, ["ts", "event_id"], sums={"stretch": F.col("paid").cast("int")}, inclusive=False)
    failures = (
        counted.groupBy(*SUBSCRIPTION, "stretch")
        .agg(
            F.min(F.when(~F.col("paid"), F.col("ts"))).alias("failed_at"),
            F.max(F.when(F.col("paid"), F.col("ts"))).alias("paid_at"),
            F.sum(F.when(F.col("paid"), F.col("proceeds"))).alias("proceeds"),
        )
        .where(F.col("failed_at").isNotNull())
    )
    waited = (F.unix_micros("paid_at") - F.unix_micros("failed_at")) / F.lit(MICROS_PER_DAY)
    return (
        failures.groupBy("app_id", F.trunc(utc_date(F.col("failed_at")), "month").alias("month"))
        .agg(
            F.count("*").alias("failures"),
            F.count("paid_at").alias("recovered"),
            F.coalesce(F.sum("proceeds"), F.lit(0)).cast(MONEY).alias("recovered_net"),
            F.avg(waited).alias("mean_days"),
        )
        .select("app_id", "month", "failures", "recovered",
                _share(100 * F.col("recovered"), F.col("failures")).alias("recovery_rate"), "recovered_net", "mean_days")
    )
