"""Earned and deferred revenue: each payment spread over the time it pays for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.exprs import MICROS_PER_DAY, utc_date
from revlens.operators.subscriptions import role_columns, unique_events

_EXACT = "decimal(30,12)"


def _micros(day: Column) -> Column:
    return F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)


def earned_revenue_monthly(events: DataFrame, last_month: date) -> DataFrame:
    """Revenue received, refunded, earned and still deferred per app and UTC month, up to `last_month`.

    A payment is earned evenly until its paid time ends, or at once when it has no such time. Its first refund
    ends that: what was not earned by then counts as earned, and the refund is deducted. `earned` is net of
    refunds. Months without payments or refunds are included from the app's first one on.

    Each payment gives one row per month that it is earned in, at most those up to `last_month`.
    """
    unique = unique_events(events).withColumn("paid", role_columns()["paid"])
    refunds = unique.where("is_refund")
    first = refunds.groupBy("app_id", "otid", "purchased_at").agg(F.min("ts").alias("refunded_at"))
    payments = unique.where("paid").select("app_id", "otid", "purchased_at", "expiration_at", "proceeds").join(
        first, ["app_id", "otid", "purchased_at"], "left"
    )
    start, end = F.unix_micros("purchased_at"), F.unix_micros("expiration_at")
    spans = payments.select(
        "app_id", "proceeds", start.alias("start"), F.greatest(F.coalesce(end, start), start).alias("end"),
        F.when(F.col("refunded_at").isNotNull(), F.greatest(F.unix_micros("refunded_at"), start)).alias("cut"),
        F.trunc(utc_date(F.col("purchased_at")), "month").alias("first_month"),
    )
    stop = utc_date(F.timestamp_micros(F.when(F.col("cut").isNull(), F.col("end")).otherwise(F.least("cut", "end"))))
    months = F.sequence("first_month", F.least(F.trunc(stop, "month"), F.lit(last_month)), F.expr("interval 1 month"))
    by_month = spans.where(F.col("first_month") <= F.lit(last_month)).select("*", F.explode(months).alias("month"))

    def earned_before(moment: Column) -> Column:
        """What is earned of a payment before a moment."""
        whole = (F.col("start") < moment) & ((F.col("end") <= moment) | F.coalesce(F.col("cut") < moment, F.lit(False)))
        part = F.col("proceeds").cast("double") * (moment - F.col("start")) / (F.col("end") - F.col("start"))
        return F.when(whole, F.col("proceeds").cast(_EXACT)).when(F.col("start") < moment, part.cast(_EXACT)).otherwise(F.lit(0).cast(_EXACT))

    here, after = _micros(F.col("month")), _micros(F.add_months("month", 1))
    received = F.when(F.col("month") == F.col("first_month"), F.col("proceeds"))
    flows = by_month.select("app_id", "month", received.alias("received"), (earned_before(after) - earned_before(here)).alias("gross"))
    deducted = refunds.select("app_id", F.trunc(utc_date(F.col("ts")), "month").alias("month"), F.abs("proceeds").alias("refunded"))
    deducted = deducted.where(F.col("month") <= F.lit(last_month))
    sums = flows.unionByName(deducted, allowMissingColumns=True).groupBy("app_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,12)").alias(c) for c in ("received", "refunded", "gross")]
    )
    every = sums.groupBy("app_id").agg(
        F.explode(F.sequence(F.min("month"), F.lit(last_month), F.expr("interval 1 month"))).alias("month")
    )
    zero = F.lit(0).cast("decimal(38,12)")
    filled = every.join(sums, ["app_id", "month"], "left").select(
        "app_id", "month", *[F.coalesce(c, zero).alias(c) for c in ("received", "refunded", "gross")]
    )
    so_far = Window.partitionBy("app_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    cents = lambda c: F.round(c, 2).cast("decimal(18,2)")
    return filled.select(
        "app_id", "month", cents(F.col("received")).alias("received"), cents(F.col("refunded")).alias("refunded"),
        cents(F.col("gross") - F.col("refunded")).alias("earned"),
        cents(F.sum(F.col("received") - F.col("gross")).over(so_far)).alias("deferred"),
    )
