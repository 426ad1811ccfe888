"""One row per subscription.

Every cohort report groups subscriptions, so the expensive step is the single
`groupBy(app_id, otid)` over the revenue log in `subscription_facts`. It
aggregates with partial (map-side) combining, which keeps a hot subscription
from landing whole on one task. The per-subscription views below are
projections of that one aggregate, and reports that need several of them read
the same row instead of joining.

Arg-min lookups use `min(struct(order..., value))`, which orders by the leading
fields and breaks ties by `event_id`.
"""

from __future__ import annotations

from decimal import Decimal
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.exprs import is_true, local_date, ts_lit, utc_date, whole_seconds

def paid_name() -> Column:
    """The event is one of the sale names."""
    return F.col("name").isin(*config.PAID_NAMES)


def production_revenue_events(
    events: DataFrame,
    apps: list[int] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Production rows with a usable subscription id, optionally by app and `[start, end)` on ts.

    Repeated rows are kept; the predicates reach the Parquet scan.
    """
    cond = (F.col("is_sandbox") == F.lit(False)) & F.col("otid").isNotNull() & (F.col("otid") != "")
    if apps is not None:
        cond = cond & F.col("app_id").isin(*apps)
    if start is not None:
        cond = cond & (F.col("ts") >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col("ts") < ts_lit(end))
    return events.where(cond)


# Revenue-log columns the subscription reports read.
EVENT_COLUMNS = (
    "event_id", "app_id", "otid", "name", "ts", "purchased_at", "install_at", "expiration_at", "product_id",
    "price", "proceeds", "is_refund", "country_code", "cancel_reason",
)


def production_events(events: DataFrame) -> DataFrame:
    """Every production revenue event once, with or without a subscription id.

    Rows sharing an event_id are exact copies, so a distinct over the read
    columns removes them. It runs as a hash aggregate combined map-side, where
    deduplicating on event_id alone would sort the whole log.
    """
    return events.where(F.col("is_sandbox") == F.lit(False)).select(*EVENT_COLUMNS).distinct()


def with_subscription_id(events: DataFrame) -> DataFrame:
    return events.where(F.col("otid").isNotNull() & (F.col("otid") != ""))


def unique_events(events: DataFrame) -> DataFrame:
    """Production revenue events of a subscription, with exact repeats collapsed (copies share event_id)."""
    return with_subscription_id(production_events(events))


def role_columns() -> dict[str, Column]:
    """Lifecycle roles of a revenue event; NULL reasons and flags do not match."""
    name = F.col("name")
    reason = F.col("cancel_reason")
    billing_error = is_true(reason == "BILLING_ERROR")
    unsub = is_true(reason == "UNSUBSCRIBE")
    return {
        "loss": is_true(name.isin("expiration", "cancellation", "billing_issue")) | billing_error,
        "paid": is_true(paid_name() & (F.col("is_refund") == F.lit(False)) & (F.col("proceeds") > 0)),
        "unsub": unsub,
        "billing": is_true(name == "billing_issue") | billing_error,
        "cancel": is_true(name == "cancellation") | unsub,
        "expire": is_true(name == "expiration"),
    }


def lifecycle_roles(events: DataFrame) -> DataFrame:
    """Each unique production revenue event with its role flags."""
    roles = role_columns()
    return unique_events(events).select("event_id", *[c.alias(n) for n, c in roles.items()])


def _geo_condition(geo: str) -> Column:
    if geo == "all":
        return F.lit(True)
    return is_true(F.col("country_code") == F.lit(geo))


def order_key() -> Column:
    """(purchased_at, event_id) packed into one decimal(38,0) that sorts the same way.

    A fixed-width key lets `min_by` pick a subscription's first row inside a hash
    aggregate; a struct key would force a sort-based aggregate over the whole log.
    """
    micros = (F.unix_micros(F.col("purchased_at")).cast("decimal(38,0)") + F.lit(Decimal(10**17))) * F.lit(Decimal(10**20))
    return (micros + F.col("event_id").cast("decimal(38,0)") + F.lit(Decimal(2**63))).cast("decimal(38,0)")


# How one aggregate over a subscription's events is computed, and how those of two parts of the events
# combine. `first` and `last` take the value on the earliest or latest row by (purchased_at, event_id).
COMBINED = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum, "any": F.bool_or}
ORDERED = {"first": (F.min_by, F.min), "last": (F.max_by, F.max)}


def _aggregate(kind: str, rows: Column, value: Column | None) -> Column:
    """An aggregate of `value` over the rows where `rows` holds; `count` and `any` are about the rows themselves."""
    if kind == "count":
        return F.count_if(rows)
    if kind == "any":
        return F.bool_or(rows)
    if kind in ORDERED:
        return ORDERED[kind][0](value, F.when(rows, order_key()))
    return COMBINED[kind](F.when(rows, value))


def net_proceeds() -> Column:
    """A subscription's lifetime net: proceeds of its sales minus its refunds, as an aggregate."""
    refund = is_true(F.col("is_refund"))
    signed = F.when(refund, -F.abs("proceeds")).when(paid_name(), F.col("proceeds"))
    return F.coalesce(F.sum(signed), F.lit(0)).cast("decimal(18,6)")


def is_annual(product: Column) -> Column:
    """The product id says annual or year (any case)."""
    p = F.lower(product)
    return p.contains("annual") | p.contains("year")


def _declared_facts(geos: tuple) -> dict[str, tuple[str, Column, Column | None]]:
    """Every fact about a subscription: its kind, the events that count, and their value."""
    is_refund = is_true(F.col("is_refund"))
    initial = F.col("name") == "initial_purchase"
    leave = F.col("name").isin("cancellation", "billing_issue")
    paid_renewal = (F.col("name") == "renewal") & ~is_refund & (F.col("price") > 0)
    paid = F.col("paid")
    sale = paid_name() & ~is_refund
    purchased, annual = F.col("purchased_at"), is_annual(F.col("product_id"))
    facts = {
        # starts
        "start_at": ("min", initial, purchased),
        "start_annual": ("first", initial, annual),
        # intent churn on the event clock
        "leave_at": ("min", leave, F.col("ts")),
        "last_renewal_s": ("max", paid_renewal, whole_seconds(F.col("ts"))),
        # state on the purchase clock
        "first_loss": ("min", F.col("loss"), purchased),
        "last_loss": ("max", F.col("loss"), purchased),
        "last_paid": ("max", paid, purchased),
        "first_unsub": ("min", F.col("unsub"), purchased),
        "last_billing": ("max", F.col("billing"), purchased),
        "paid_expiry": ("max", paid, F.col("expiration_at")),
        "ever_unsub": ("any", F.col("unsub"), None),
        "ever_expired": ("any", F.col("expire"), None),
        # economics
        "paid_proceeds": ("sum", sale, F.col("proceeds")),
        "refund_proceeds": ("sum", is_refund, F.abs(F.col("proceeds"))),
        "weekly_price": ("first", paid & F.lower(F.col("product_id")).contains("week"), F.col("proceeds")),
        # payments in order of purchase
        "payments": ("count", paid, None),
        "last_paid_expiry": ("last", paid, F.col("expiration_at")),
        # refunds on the event clock, by price
        "gross_price": ("sum", sale & (F.col("price") > 0), F.col("price")),
        "refund_price": ("sum", is_refund, F.col("price")),
        "first_refund_at": ("min", is_refund, F.col("ts")),
    }
    for g in geos:
        cond = paid_name() & _geo_condition(g)
        facts |= {
            f"{g}_n": ("count", cond, None),
            f"{g}_install": ("min", cond, F.col("install_at")),
            f"{g}_purchase": ("min", cond, purchased),
            f"{g}_annual": ("first", cond, annual),
            f"{g}_first_paid": ("min", cond & paid, purchased),
        }
    return facts


def subscription_facts(unique: DataFrame, geos: tuple = config.GEOS, mergeable: bool = False) -> DataFrame:
    """All per-subscription aggregates in one pass over unique production events.

    With `mergeable`, each fact that depends on the order of purchase also gets the place of its row in
    that order, as `<fact>_order`, so that `merged_facts` can combine the facts of several parts of the log.
    """
    roles = role_columns()
    ev = unique.select(
        "app_id", "otid", "event_id", "name", "ts", "purchased_at", "install_at", "expiration_at",
        "product_id", "price", "proceeds", "is_refund", "country_code",
        *[c.alias(n) for n, c in roles.items()],
    )
    declared = _declared_facts(geos)
    aggs = [_aggregate(*fact).alias(name) for name, fact in declared.items()]
    if mergeable:
        aggs += [
            ORDERED[kind][1](F.when(rows, order_key())).alias(f"{name}_order")
            for name, (kind, rows, _) in declared.items() if kind in ORDERED
        ]
    return ev.groupBy("app_id", "otid").agg(*aggs)


def merged_facts(parts: DataFrame, geos: tuple = config.GEOS) -> DataFrame:
    """Mergeable facts of several parts of the log, which share no event, as those of the whole log."""
    aggs = []
    for name, (kind, _, _) in _declared_facts(geos).items():
        if kind in ORDERED:
            pick, bound = ORDERED[kind]
            aggs += [pick(name, f"{name}_order").alias(name), bound(f"{name}_order").alias(f"{name}_order")]
        else:
            aggs.append(COMBINED[kind](name).cast(parts.schema[name].dataType).alias(name))
    return parts.groupBy("app_id", "otid").agg(*aggs)


def plan_of(annual: Column) -> Column:
    """annual when the first row's product says so, else weekly."""
    return F.when(F.coalesce(annual, F.lit(False)), F.lit("annual")).otherwise(F.lit("weekly"))


def starts_view(facts: DataFrame, extra: tuple = ()) -> DataFrame:
    """Subscriptions with an initial purchase: start day (UTC) and plan of the earliest one."""
    return facts.where(F.col("start_at").isNotNull()).select(
        "app_id",
        "otid",
        utc_date(F.col("start_at")).alias("start_day"),
        plan_of(F.col("start_annual")).alias("plan"),
        *extra,
    )


def lost_column() -> Column:
    """Lost unless a paid renewal comes strictly after the first leave signal, in whole seconds."""
    later = F.col("last_renewal_s") > whole_seconds(F.col("leave_at"))
    return F.col("leave_at").isNotNull() & ~F.coalesce(later, F.lit(False))


def lost_view(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("leave_at").isNotNull()).select(
        "app_id", "otid", "leave_at", lost_column().alias("lost")
    )


def with_state(facts: DataFrame, as_of: datetime = config.AS_OF) -> DataFrame:
    """Add the derived state flags to subscription facts."""
    has_loss = F.col("first_loss").isNotNull()
    recovered = has_loss & is_true(F.col("last_paid") > F.col("last_loss"))
    billing_now = F.col("last_billing").isNotNull() & (
        F.col("last_paid").isNull() | (F.col("last_paid") <= F.col("last_billing"))
    )
    alive = ~has_loss | recovered | is_true(F.col("paid_expiry") > ts_lit(as_of))
    net = F.coalesce(F.col("paid_proceeds"), F.lit(0)) - F.coalesce(F.col("refund_proceeds"), F.lit(0))
    return facts.withColumns(
        {
            "ever_unsub": is_true(F.col("ever_unsub")),
            "ever_expired": is_true(F.col("ever_expired")),
            "recovered": recovered,
            "billing_now": billing_now,
            "alive": alive,
            "net": net.cast("decimal(18,6)"),
            "weekly_price": F.col("weekly_price").cast("decimal(18,6)"),
        }
    )


STATE_COLUMNS = [
    "first_loss", "last_loss", "last_paid", "first_unsub", "last_billing", "paid_expiry",
    "ever_unsub", "ever_expired", "recovered", "billing_now", "alive",
]


def state_view(facts: DataFrame, as_of: datetime = config.AS_OF) -> DataFrame:
    return with_state(facts, as_of).select("app_id", "otid", *STATE_COLUMNS)


def economics_view(facts: DataFrame) -> DataFrame:
    return with_state(facts).select("app_id", "otid", "net", "weekly_price")


def anchors_view(
    facts: DataFrame,
    tz: str = config.COHORT_TZ,
    geos: tuple = config.GEOS,
    paying_only: bool = False,
    extra: tuple = (),
) -> DataFrame:
    """Install-cohort anchors, one row per (geo, app_id, otid) that has paid-name rows in that geo.

    `extra` names columns of the facts to carry along, so reports read state and
    economics from the same row instead of joining.
    """
    per_geo = [
        F.struct(
            F.lit(g).alias("geo"),
            F.col(f"{g}_n").alias("n"),
            local_date(F.coalesce(F.col(f"{g}_install"), F.col(f"{g}_purchase")), tz).alias("cohort_day"),
            plan_of(F.col(f"{g}_annual")).alias("plan"),
            F.col(f"{g}_first_paid").alias("first_paid_at"),
        )
        for g in geos
    ]
    out = facts.select("app_id", "otid", *extra, F.inline(F.array(*per_geo))).where(F.col("n") > 0)
    if paying_only:
        out = out.where(F.col("first_paid_at").isNotNull())
    return out.select("geo", "app_id", "otid", "cohort_day", "plan", "first_paid_at", *extra)


def churn_age_view(facts: DataFrame, params: config.Params = config.Params()) -> DataFrame:
    """Days from first payment to churn, and age today, per paying subscription (geo all).

    Annual plans churn at the first unsubscribe; weekly plans at the first loss
    unless the subscription recovered. No churn gives a NULL age (never).
    """
    carried = ("first_unsub", "first_loss", "recovered", "billing_now", "ever_unsub", "ever_expired")
    anchors = anchors_view(with_state(facts, params.as_of), params.tz, ("all",), True, carried)
    first_paid_day = utc_date(F.col("first_paid_at"))
    churn_at = F.when(F.col("plan") == "annual", F.col("first_unsub")).otherwise(
        F.when(~F.col("recovered"), F.col("first_loss"))
    )
    return anchors.select(
        "app_id", "otid", "plan", "cohort_day", *carried[2:],
        first_paid_day.alias("first_paid_day"),
        F.datediff(utc_date(churn_at), first_paid_day).alias("churn_age"),
        F.datediff(F.lit(params.today), first_paid_day).alias("age_today"),
    )
