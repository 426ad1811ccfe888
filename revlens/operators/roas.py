"""Install-cohort return on ad spend and the inputs of its projection.

Anchors come from subscription facts (one row per subscription and geo).
Revenue events are joined to anchors on (app_id, otid); the anchor side has at
most one row per key and geo, so the join never fans out. Cohort-level results
(app x geo x day) are small, and their join to daily spend is left to adaptive
execution, which broadcasts it when its measured size allows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.exprs import MONEY, is_true, local_date, raw_pct, round_money, ts_lit
from revlens.operators.cohorts import monday_of
from revlens.operators.subscriptions import anchors_view, net_proceeds, paid_name, with_state
from revlens.session import materialize

COHORT_KEY = ["app_id", "geo", "cohort_day"]


def cohort_cutoff(params: config.Params):
    return params.today - timedelta(days=params.install_days)


def cohort_revenue_by_age(unique: DataFrame, facts: DataFrame, params: config.Params = config.Params()) -> DataFrame:
    """Every paid or refund event attached to its subscription's install cohort in each geo.

    The geo applies to the anchor only: a subscription anchored in US carries all of
    its revenue, wherever later events were booked.
    """
    # Read back from a table, the anchors are shuffled for this join alone, so adaptive
    # execution can split the events of a subscription that has very many.
    anchors = materialize(anchors_view(facts, params.tz, params.geos).select("geo", "app_id", "otid", "cohort_day"), "anchors")
    is_refund = is_true(F.col("is_refund"))
    events = unique.where(paid_name() | is_refund).select(
        "app_id",
        "otid",
        "event_id",
        local_date(F.col("ts"), params.tz).alias("ts_day"),
        F.when(is_refund, -F.abs(F.col("proceeds"))).otherwise(F.col("proceeds")).cast("decimal(18,6)").alias("net"),
        is_refund.alias("is_refund"),
    )
    return events.join(anchors, ["app_id", "otid"]).select(
        "geo",
        "app_id",
        "otid",
        "event_id",
        "cohort_day",
        F.datediff(F.col("ts_day"), F.col("cohort_day")).alias("age"),
        "net",
        "is_refund",
    )


def _cohort_spend(spend: DataFrame) -> DataFrame:
    return spend.select(
        "app_id",
        "geo",
        F.col("date").alias("cohort_day"),
        F.when(F.col("spend_usd") > 0, F.col("spend_usd")).cast("decimal(18,2)").alias("spend"),
    )


def roas_cohorts(
    revenue: DataFrame, facts: DataFrame, spend: DataFrame, params: config.Params = config.Params()
) -> DataFrame:
    """Buyers, cumulative net at fixed ages, lifetime net, refunds and spend per install cohort."""
    cutoff = cohort_cutoff(params)
    buyers = (
        anchors_view(facts, params.tz, params.geos)
        .where(F.col("cohort_day") >= F.lit(cutoff))
        .groupBy(*COHORT_KEY)
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    sums = [
        round_money(F.coalesce(F.sum(F.when(F.col("age") <= m, F.col("net"))), F.lit(0))).alias(f"p{m}")
        for m in config.ROAS_MILESTONES
    ]
    money = (
        revenue.where(F.col("cohort_day") >= F.lit(cutoff))
        .groupBy(*COHORT_KEY)
        .agg(
            *sums,
            round_money(F.sum("net")).alias("lifetime"),
            round_money(F.coalesce(F.sum(F.when(F.col("is_refund"), F.abs(F.col("net")))), F.lit(0))).alias("refunds"),
        )
    )
    as_of_local = local_date(ts_lit(params.as_of), params.tz)
    out = buyers.join(money, COHORT_KEY, "left").join(_cohort_spend(spend), COHORT_KEY, "left")
    zero = F.lit(0).cast("decimal(18,2)")
    milestone_cols = [F.coalesce(F.col(f"p{m}"), zero).alias(f"p{m}") for m in config.ROAS_MILESTONES]
    return out.select(
        *COHORT_KEY,
        F.datediff(as_of_local, F.col("cohort_day")).alias("age_days"),
        "buyers",
        *milestone_cols,
        F.coalesce(F.col("lifetime"), zero).alias("lifetime"),
        F.coalesce(F.col("refunds"), zero).alias("refunds"),
        "spend",
    )


def acquisition_cost(facts: DataFrame, spend: DataFrame, params: config.Params = config.Params()) -> DataFrame:
    """Ad spend, buyers and what each payer cost per app, geo and install day.

    Days with spend but no buyers stay, and so do buyers on days without spend.
    Buyers include trials that never paid. The geo `all` is not the sum of the others.
    """
    key = ["app_id", "geo", "day"]
    bought = (
        anchors_view(with_state(facts, params.as_of), params.tz, params.geos, extra=("net",))
        .groupBy("app_id", "geo", F.col("cohort_day").alias("day"))
        .agg(F.count("*").alias("buyers"), F.count("first_paid_at").alias("payers"), F.sum("net").alias("net"))
    )
    spent = spend.where(F.col("spend_usd") > 0).select("app_id", "geo", F.col("date").alias("day"), F.col("spend_usd").alias("spend"))
    both = bought.join(spent, key, "full").select(
        *key,
        *[F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in
          (("spend", "decimal(18,2)"), ("buyers", "bigint"), ("payers", "bigint"), ("net", "decimal(18,6)"))],
    )
    priced = (F.col("spend") > 0) & (F.col("payers") > 0)
    return both.select(
        "*",
        (F.col("net") - F.col("spend")).cast("decimal(18,6)").alias("margin"),
        F.when(priced, F.col("spend").cast("double") / F.col("payers")).alias("cost_per_payer"),
    )


def revenue_curves(revenue: DataFrame, params: config.Params = config.Params()) -> DataFrame:
    """Sparse (age, net) curve per install cohort; zero entries after rounding are dropped.

    A curve has one entry per distinct age, so its length is bounded by the
    cohort's age in days, not by its number of events.
    """
    cutoff = cohort_cutoff(params)
    per_age = (
        revenue.where(F.col("cohort_day") >= F.lit(cutoff))
        .groupBy(*COHORT_KEY, "age")
        .agg(round_money(F.sum("net")).alias("net"))
    )
    entry = F.when(F.col("net") != 0, F.struct(F.col("age").cast("int").alias("age"), F.col("net")))
    return per_age.groupBy(*COHORT_KEY).agg(F.sort_array(F.collect_list(entry)).alias("curve"))


def _by_period(curves: DataFrame, spend: DataFrame, grain: str) -> tuple[DataFrame, DataFrame]:
    """Curves and spend of all install days of a period together; the period's first day stands for it."""
    period = period_start(F.col("cohort_day"), grain).alias("cohort_day")
    entries = curves.join(spend, COHORT_KEY, "left_semi").select("app_id", "geo", period, F.inline("curve"))
    per_age = entries.groupBy(*COHORT_KEY, "age").agg(F.sum("net").cast("decimal(18,2)").alias("net"))
    return (
        per_age.groupBy(*COHORT_KEY).agg(F.sort_array(F.collect_list(F.struct("age", "net"))).alias("curve")),
        spend.groupBy("app_id", "geo", period).agg(F.sum("spend").cast("decimal(18,2)").alias("spend")),
    )


def break_even_age(curves: DataFrame, roas: DataFrame, grain: str = "day") -> DataFrame:
    """First age at which a cohort's running net reaches its spend (first crossing wins).

    With grain `week` or `month`, the install days of a period that have spend count as one cohort.
    Days too young for an age add spend but no revenue there yet, so a recent period's age can still fall.
    """
    spend = roas.where(F.col("spend").isNotNull()).select(*COHORT_KEY, "spend")
    if grain != "day":
        curves, spend = _by_period(curves, spend, grain)
    rows = spend.join(curves, COHORT_KEY, "left")
    zero = F.lit(0).cast("decimal(38,2)")
    init = F.struct(
        zero.alias("run"),
        F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("decimal(38,2)").alias("net"),
    )

    def step(acc: Column, e: Column) -> Column:
        run = (acc["run"] + e["net"]).cast("decimal(38,2)")
        hit = acc["age"].isNull() & (run >= F.col("spend"))
        return F.struct(
            run.alias("run"),
            F.when(hit, e["age"]).otherwise(acc["age"]).alias("age"),
            F.when(hit, run).otherwise(acc["net"]).alias("net"),
        )

    walked = F.aggregate(F.coalesce(F.col("curve"), F.array()), init, step)
    return rows.select(
        *COHORT_KEY,
        "spend",
        walked["age"].alias("break_even_age"),
        walked["net"].cast("decimal(18,2)").alias("running_net"),
    )


def period_start(day: Column, grain: str) -> Column:
    if grain == "day":
        return day
    if grain == "week":
        return monday_of(day)
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"unknown grain {grain!r}")


def roas_by_period(
    roas: DataFrame, params: config.Params = config.Params(), range_days: int | None = 90, grain: str = "week"
) -> DataFrame:
    """ROAS per app, geo, period and milestone as a ratio of sums over eligible days."""
    df = roas
    if range_days is not None:
        df = df.where(F.col("cohort_day") >= F.lit(params.today - timedelta(days=range_days)))
    milestones = [
        F.struct(F.lit(str(m)).alias("milestone"), F.lit(m).alias("min_age"), F.col(f"p{m}").alias("p"))
        for m in config.ROAS_MILESTONES
    ]
    milestones.append(
        F.struct(F.lit("lifetime").alias("milestone"), F.lit(None).cast("int").alias("min_age"), F.col("lifetime").alias("p"))
    )
    long = df.select(
        "app_id", "geo", period_start(F.col("cohort_day"), grain).alias("period_start"),
        "age_days", "spend", F.inline(F.array(*milestones)),
    )
    eligible = F.col("spend").isNotNull() & (F.col("min_age").isNull() | (F.col("age_days") >= F.col("min_age")))
    grouped = long.groupBy("app_id", "geo", "period_start", "milestone").agg(
        F.sum(F.when(eligible, F.col("p"))).alias("proceeds"),
        F.sum(F.when(eligible, F.col("spend"))).alias("spend"),
    )
    ratio = F.round(F.lit(100).cast("decimal(38,6)") * F.col("proceeds") / F.col("spend"), 1)
    return grouped.select(
        "app_id",
        "geo",
        "period_start",
        "milestone",
        F.col("proceeds").cast("decimal(18,2)").alias("proceeds"),
        F.col("spend").cast("decimal(18,2)").alias("spend"),
        F.when(F.col("spend") != 0, ratio).cast("double").alias("roas_pct"),
    )


def proas_inputs(facts: DataFrame, spend: DataFrame, params: config.Params = config.Params()) -> DataFrame:
    """Paying-subscriber inputs of the ROAS projection per app, geo and install day.

    Anchors (per geo), state and economics are columns of the same subscription
    row, so this is one aggregate with no join between subscription tables.
    """
    carried = ("alive", "ever_unsub", "net", "weekly_price")
    subs = anchors_view(with_state(facts, params.as_of), params.tz, params.geos, True, carried).where(
        F.col("cohort_day") >= F.lit(cohort_cutoff(params))
    )
    weekly = F.col("plan") == "weekly"
    annual = F.col("plan") == "annual"
    priced = weekly & F.col("weekly_price").isNotNull()
    priced_alive = priced & F.col("alive")
    zero6 = F.lit(0).cast("decimal(18,6)")
    grouped = subs.groupBy(*COHORT_KEY).agg(
        F.count_if(weekly).alias("weekly_subs"),
        F.count_if(weekly & F.col("alive")).alias("weekly_alive"),
        F.count_if(annual).alias("annual_subs"),
        F.count_if(annual & ~F.col("ever_unsub")).alias("annual_on"),
        F.coalesce(F.sum(F.when(weekly, F.col("net"))), zero6).cast("decimal(18,6)").alias("net_weekly"),
        F.coalesce(F.sum(F.when(annual, F.col("net"))), zero6).cast("decimal(18,6)").alias("net_annual"),
        F.coalesce(F.sum("net"), zero6).cast("decimal(18,6)").alias("net_total"),
        F.count_if(priced_alive).alias("price_n"),
        F.avg(F.when(priced_alive, F.col("weekly_price"))).alias("_mean"),
        F.min(F.when(priced, F.col("weekly_price"))).alias("_min"),
        F.max(F.when(priced, F.col("weekly_price"))).alias("_max"),
    )
    out = grouped.join(_cohort_spend(spend), COHORT_KEY, "left")
    return out.select(
        "app_id", "geo", "cohort_day", "weekly_subs", "weekly_alive", "annual_subs", "annual_on",
        "net_weekly", "net_annual", "net_total", "price_n",
        F.coalesce(F.round(F.col("_mean"), 3), F.lit(0)).cast("decimal(18,3)").alias("price_mean"),
        F.coalesce(F.col("_min"), zero6).cast("decimal(18,6)").alias("price_min"),
        F.coalesce(F.col("_max"), zero6).cast("decimal(18,6)").alias("price_max"),
        "spend",
    )


def weekly_proceeds_estimate(unique: DataFrame, params: config.Params = config.Params(),
                             min_n: int = config.WEEKLY_ESTIMATE_MIN_N,
                             days: int = config.WEEKLY_ESTIMATE_DAYS) -> DataFrame:
    """Refund-adjusted mean net proceeds per weekly renewal, per app and geo, with app fallback."""
    since = params.as_of - timedelta(days=days)
    is_refund = is_true(F.col("is_refund"))
    weekly = (F.col("purchased_at") >= ts_lit(since)) & F.lower(F.col("product_id")).contains("week")
    renewal = (F.col("name") == "renewal") & ~is_refund & (F.col("proceeds") > 0)
    aggs = []
    for g in params.geos:
        in_geo = weekly if g == "all" else weekly & is_true(F.col("country_code") == g)
        aggs += [
            F.count_if(in_geo & renewal).alias(f"{g}_n"),
            F.coalesce(F.sum(F.when(in_geo & renewal, F.col("proceeds"))), F.lit(0)).alias(f"{g}_gross"),
            F.coalesce(F.sum(F.when(in_geo & is_refund, F.abs(F.col("proceeds")))), F.lit(0)).alias(f"{g}_refunds"),
        ]
    per_app = unique.groupBy("app_id").agg(*aggs)

    def mean(g: str) -> Column:
        n = F.col(f"{g}_n")
        value = F.round((F.col(f"{g}_gross") - F.col(f"{g}_refunds")).cast("decimal(38,6)") / n, 3)
        return F.when(n > 0, value).cast("decimal(18,3)")

    def valid(g: str) -> Column:
        return (F.col(f"{g}_n") >= min_n) & is_true(mean(g) > 0)

    rows = []
    for g in params.geos:
        own = "app" if g == "all" else "app_geo"
        value = F.when(valid(g), mean(g))
        n = F.when(valid(g), F.col(f"{g}_n"))
        source = F.when(valid(g), F.lit(own))
        if g != "all":
            value = value.when(valid("all"), mean("all"))
            n = n.when(valid("all"), F.col("all_n"))
            source = source.when(valid("all"), F.lit("app_fallback"))
        rows.append(
            F.struct(
                F.lit(g).alias("geo"),
                value.alias("value"),
                F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
                source.alias("source"),
            )
        )
    return per_app.select("app_id", F.inline(F.array(*rows)))


def roas_proas_reconciliation(roas: DataFrame, proas: DataFrame) -> DataFrame:
    """Check that ROAS lifetime net and projection-input net agree, cohort by cohort.

    They may differ only through subscriptions that never paid, which ROAS counts
    as buyers and the projection inputs leave out.
    """
    p = proas.select(
        *COHORT_KEY,
        round_money(F.col("net_total")).alias("proas_net"),
        (F.col("weekly_subs") + F.col("annual_subs")).alias("paying"),
    )
    zero = F.lit(0).cast("decimal(18,2)")
    out = roas.select(*COHORT_KEY, F.col("lifetime").alias("roas_lifetime"), "buyers").join(p, COHORT_KEY, "left")
    diff = (F.col("roas_lifetime") - F.coalesce(F.col("proas_net"), zero)).cast("decimal(18,2)")
    return out.select(
        *COHORT_KEY,
        "roas_lifetime",
        F.coalesce(F.col("proas_net"), zero).alias("proas_net"),
        (F.col("buyers") - F.coalesce(F.col("paying"), F.lit(0))).alias("unpaid_subs"),
        diff.alias("diff"),
        (diff == 0).alias("agree"),
    )


def expected_payments(rates: Column, made: Column, horizon: int) -> Column:
    """Payments to expect of a live subscription in its next `horizon` renewals, after `made` of them.

    `rates` holds the share that makes each renewal among those due. Beyond the last known renewal the
    geometric mean of all known ones goes on. NULL without any known renewal.
    """
    known = F.size(rates)
    usual = F.pow(F.aggregate(rates, F.lit(1.0), lambda all_, r: all_ * r), F.lit(1.0) / known)
    start = F.struct(F.lit(1.0).alias("alive"), F.lit(0.0).alias("total"))

    def step(so_far: Column, k: Column) -> Column:
        alive = so_far["alive"] * F.when(made + k <= known, F.get(rates, made + k - 1)).otherwise(usual)
        return F.struct(alive.alias("alive"), (so_far["total"] + alive).alias("total"))

    return F.when(known > 0, F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step)["total"])


def roas_projection(proas: DataFrame, estimate: DataFrame, survival: DataFrame, params: config.Params = config.Params(),
                    horizon_weeks: int = 52) -> DataFrame:
    """Forward projection of each install cohort's return on ad spend over the next `horizon_weeks`.

    Net to date, plus for each live weekly subscriber the cohort's own mean weekly price (where it has none, the
    app's estimate) times the payments still to expect, plus for each annual subscriber still on
    the cohort's mean annual net times the chance of the next renewal. Renewal rates by number of
    renewals come from `survival` (see `retention.renewal_survival`), which counts young subscriptions
    fairly; a cohort's subscribers have made one weekly renewal per week since install. Apps without known
    renewals add nothing beyond the net to date.
    """
    ordered = F.array_sort(F.collect_list(F.when(F.col("due") > 0, F.struct("renewal", (F.col("renewed") / F.col("due")).alias("rate")))))
    rates = survival.groupBy("app_id").pivot("plan", ["weekly", "annual"]).agg(F.transform(ordered, lambda r: r["rate"]))
    est = estimate.select("app_id", "geo", F.col("value").alias("weekly_estimate"))
    none = F.array().cast("array<double>")
    df = proas.join(est, ["app_id", "geo"], "left").join(rates, "app_id", "left")
    age_weeks = F.floor(F.datediff(F.lit(params.today), F.col("cohort_day")) / 7).cast("int")
    price = F.when(F.col("price_n") > 0, F.col("price_mean")).otherwise(F.col("weekly_estimate")).cast("double")
    weeks = expected_payments(F.coalesce("weekly", none), age_weeks, horizon_weeks)
    renews = expected_payments(F.coalesce("annual", none), F.floor(age_weeks / 52).cast("int"), 1)
    annual_price = F.when(F.col("annual_subs") > 0, F.col("net_annual").cast("double") / F.col("annual_subs"))
    projected = (
        F.col("net_total").cast("double")
        + F.coalesce(F.col("weekly_alive") * price * weeks, F.lit(0.0))
        + F.coalesce(F.col("annual_on") * annual_price * renews, F.lit(0.0))
    )
    ratio = F.when(F.col("spend") > 0, F.round(F.lit(100.0) * projected / F.col("spend").cast("double"), 1))
    return df.select(
        "app_id", "geo", "cohort_day", F.round(price, 3).alias("weekly_price"), F.round(weeks, 3).alias("expected_weeks"),
        F.round(projected, 2).cast("decimal(18,2)").alias("projected_net"), "spend", ratio.alias("projected_roas_pct"),
    )


def paid_install_return(installs: DataFrame, revenue_events: DataFrame, spend: DataFrame, tz: str = config.COHORT_TZ) -> DataFrame:
    """Return on ad spend from users whom ads brought, per app and month of their first install.

    `installs` comes from `kpis.install_sources`. Users who installed on their own stand beside those
    from ads. Months with spend but no users count, too.
    """
    users = installs.groupBy("app_id", "user_id").agg(F.min(F.struct("ts", "event_id", "source")).alias("first")).select(
        "app_id", "user_id", F.trunc(local_date(F.col("first.ts"), tz), "month").alias("month"),
        is_true(F.col("first.source") == "paid").alias("paid"),
    )
    columns = ["event_id", "app_id", "user_id", "name", "is_refund", "proceeds"]
    events = revenue_events.where((F.col("is_sandbox") == F.lit(False)) & (F.col("user_id") != "")).select(*columns).distinct()
    nets = events.groupBy("app_id", "user_id").agg(net_proceeds().alias("net"))
    paid = F.col("paid")
    zero = F.lit(0).cast(MONEY)
    grouped = users.join(nets, ["app_id", "user_id"], "left").groupBy("app_id", "month").agg(
        F.count_if(paid).alias("paid_users"), F.count_if(~paid).alias("other_users"),
        F.sum(F.when(paid, F.col("net"))).cast(MONEY).alias("paid_net"), F.sum(F.when(~paid, F.col("net"))).cast(MONEY).alias("other_net"),
    )
    monthly = spend.where((F.col("geo") == "all") & (F.col("spend_usd") > 0)).groupBy("app_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("spend_usd").cast("decimal(18,2)").alias("spend")
    )
    both = grouped.join(monthly, ["app_id", "month"], "full").select(
        "app_id", "month", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("paid_users", "other_users")],
        *[F.coalesce(c, zero).alias(c) for c in ("paid_net", "other_net")],
        F.coalesce("spend", F.lit(0).cast("decimal(18,2)")).alias("spend"),
    )
    return both.withColumn("paid_roas", raw_pct(F.col("paid_net"), F.col("spend")))
