"""The transaction ledger: ingest both providers, deduplicate, enrich, page and repair.

Deduplication ("first arrival wins") is one aggregate per dedupe key over the
stored keys and the new candidates together: a stored key always wins, else
the earliest candidate by (received_at, id). The aggregate combines map-side,
so a storm of redeliveries of one event does not pile onto one task.

Recovery flags and running lifetime spend are windows over one subscription's
history (original transaction id and sandbox flag). Rows without a
subscription id never enter those windows, and an ingest run only re-reads the
stored history of subscriptions that appear in the new batch.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.exprs import MONEY, is_true, nonempty, or_empty, round_money, utc_date
from revlens.functions.rules import exact_lookup, with_label
from revlens.operators import billing
from revlens.operators.running import running
from revlens.session import materialize

# Up to this many keys (under 100 MB) are broadcast to the scan of the stored ledger.
BROADCAST_KEYS = 1_000_000

ANCHOR_TYPES = ("renewal", "new_subscription", "trial_to_paid")


# Subscription webhooks


def subscription_transaction_type() -> Column:
    """Ledger type of a subscription webhook by first-match rules; NULL drops it."""
    d = F.col("data")
    t = F.col("type")
    period = d["periodType"]
    return (
        F.when(is_true(F.upper(d["store"]) == "STRIPE"), F.lit(None))
        .when(is_true(d["price"] < 0), F.lit("refund"))
        .when(t == "initial_purchase", F.when(is_true(period == "TRIAL"), F.lit(None)).otherwise(F.lit("new_subscription")))
        .when(
            t == "renewal",
            F.when(is_true(d["isTrialConversion"]) | is_true(period.isin("TRIAL", "INTRO")), F.lit("trial_to_paid")).otherwise(
                F.lit("renewal")
            ),
        )
        .when(t == "non_renewing_purchase", F.lit("one_time_purchase"))
        .when(t.isin(*config.LIFECYCLE_TYPES), t)
        .cast("string")
    )


def subscription_reject_reason() -> Column:
    """Why a subscription webhook gives no candidate row; NULL when it does."""
    d = F.col("data")
    t = F.col("type")
    not_negative = ~is_true(d["price"] < 0)
    known = ("initial_purchase", "renewal", "non_renewing_purchase") + config.LIFECYCLE_TYPES
    return (
        F.when(is_true(F.upper(d["store"]) == "STRIPE"), F.lit("stripe_store"))
        .when((t == "initial_purchase") & is_true(d["periodType"] == "TRIAL") & not_negative, F.lit("trial_start"))
        .when(~t.isin(*known) & not_negative, F.lit("ignored_type"))
    )


def classify_subscription_events(webhooks: DataFrame) -> DataFrame:
    """Webhooks that become ledger candidates, with their transaction type."""
    return webhooks.withColumn("transaction_type", subscription_transaction_type()).where(
        F.col("transaction_type").isNotNull()
    )


def with_store_app(webhooks: DataFrame, rules: DataFrame) -> DataFrame:
    """Add app_name from ordered keyword rules over bundle id + product id, then fixed fallbacks."""
    d = F.col("data")
    subject = F.lower(F.concat(or_empty(d["bundleId"]), or_empty(d["productId"])))
    parts = F.split(or_empty(d["productId"]), r"\.", -1)
    third = F.when(F.size(parts) >= 3, nonempty(F.get(parts, 2)))
    named = F.coalesce(F.col("app_name"), third, nonempty(d["productId"]), nonempty(d["bundleId"]), F.lit("Unknown"))
    return with_label(webhooks, rules, "store", subject, "app_name").withColumn("app_name", named)


def label_store_apps(webhooks: DataFrame, rules: DataFrame) -> DataFrame:
    return with_store_app(webhooks, rules).select("event_id", "app_name")


def purchased_at_ms(text: Column) -> Column:
    """Epoch milliseconds from digits-only text, else from an ISO-8601 instant; NULL when neither."""
    digits = text.rlike(r"^[0-9]+$")
    parsed = F.unix_millis(text.try_cast("timestamp"))
    return F.when(digits, text.try_cast("bigint")).otherwise(parsed)


def subscription_ledger_rows(classified: DataFrame, extra: tuple = ()) -> DataFrame:
    """Classified webhooks projected to ledger columns with the provider's defaults."""
    d = F.col("data")
    env = F.coalesce(nonempty(d["environment"]), F.lit("PRODUCTION"))
    zero = F.lit(0).cast("decimal(18,6)")
    return classified.select(
        "event_id",
        F.col("type").alias("event_type"),
        "transaction_type",
        or_empty(nonempty(d["productId"])).alias("product_id"),
        F.coalesce(d["price"], zero).alias("price"),
        F.coalesce(d["proceeds"], zero).alias("proceeds"),
        F.coalesce(d["priceInPurchasedCurrency"], zero).alias("price_local"),
        F.coalesce(nonempty(d["currencyCode"]), F.lit("USD")).alias("currency"),
        F.coalesce(nonempty(d["store"]), F.lit("UNKNOWN")).alias("store"),
        env.alias("environment"),
        or_empty(nonempty(d["countryCode"])).alias("country_code"),
        purchased_at_ms(d["purchasedAt"]).alias("purchased_at_ms"),
        is_true(d["isTrialConversion"]).alias("is_trial_conversion"),
        or_empty(nonempty(d["originalAppUserId"])).alias("app_user_id"),
        or_empty(nonempty(d["originalTransactionId"])).alias("original_transaction_id"),
        (env == "SANDBOX").alias("is_sandbox"),
        *extra,
    )


def subscription_key(otid: Column, ttype: Column, ms: Column) -> Column:
    """Dedupe key of a subscription event; NULL without an id or purchase time."""
    return F.when((otid != "") & ms.isNotNull(), F.concat_ws("|", otid, ttype, ms.cast("string")))


def billing_key(key: Column, ttype: Column) -> Column:
    return F.when(nonempty(key).isNotNull(), F.concat_ws("|", key, ttype))


def stored_subscription_keys(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        subscription_key(or_empty(F.col("original_transaction_id")), F.col("transaction_type"), F.col("purchased_at_ms")).alias("dedupe_key")
    ).where(F.col("dedupe_key").isNotNull())


def stored_billing_keys(ledger: DataFrame) -> DataFrame:
    return ledger.select(billing_key(F.col("stripe_dedupe_key"), F.col("transaction_type")).alias("dedupe_key")).where(
        F.col("dedupe_key").isNotNull()
    )


def held_among(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Those of `keys` (one column, already written) that a column of the stored ledger holds.

    The ledger is only scanned for them. A batch's keys are broadcast while they are
    few; a backfill with more of them joins by shuffle.
    """
    small = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
    return stored.join(small, keys.columns, "left_semi").distinct()


def first_arrivals(candidates: DataFrame, stored_keys: DataFrame | Callable[[DataFrame], DataFrame], id_col: str) -> DataFrame:
    """Candidates that hold their dedupe key first; rows without a key always pass.

    `candidates` has `dedupe_key`, `received_at` and `id_col`; a stored key beats
    every candidate, else the smallest (received_at, id) wins. A delivery is
    identified by (id, received_at), since a redelivery may repeat its id.
    `stored_keys` holds the ledger's keys, or is a function that finds those among given ones.
    """
    keyed = candidates.where(F.col("dedupe_key").isNotNull())
    unkeyed = candidates.where(F.col("dedupe_key").isNull())
    order = F.struct(F.col("received_at"), F.col(id_col).alias("id"))
    first = materialize(keyed.groupBy("dedupe_key").agg(F.min(order).alias("o")), "first_arrivals")
    asked = first.select("dedupe_key")
    hits = stored_keys(asked) if callable(stored_keys) else held_among(stored_keys, asked)
    winners = first.join(hits, "dedupe_key", "left_anti").select(
        F.col("dedupe_key").alias("_k"), F.col("o.id").alias("_winner"), F.col("o.received_at").alias("_wra")
    )
    match = (
        (F.col("dedupe_key") == F.col("_k"))
        & (F.col(id_col) == F.col("_winner"))
        & (F.col("received_at") == F.col("_wra"))
    )
    kept = keyed.join(winners, match, "left_semi")
    return kept.unionByName(unkeyed)


def losing_candidates(candidates: DataFrame, stored_keys: DataFrame, id_col: str) -> DataFrame:
    """Keyed candidates that do not survive `first_arrivals`."""
    kept = first_arrivals(candidates, stored_keys, id_col).select(F.col(id_col).alias("_kid"), F.col("received_at").alias("_kra"))
    keyed = candidates.where(F.col("dedupe_key").isNotNull())
    return keyed.join(kept, (F.col(id_col) == F.col("_kid")) & (F.col("received_at") == F.col("_kra")), "left_anti")


# Subscription history windows


def history_rows(df: DataFrame, row_id: Column, is_new: bool) -> DataFrame:
    """The columns the history windows need, from stored or new ledger rows."""
    return df.select(
        row_id.cast("string").alias("row_id"),
        F.lit(is_new).alias("is_new"),
        or_empty(F.col("original_transaction_id")).alias("original_transaction_id"),
        F.col("is_sandbox"),
        F.col("received_at"),
        F.col("transaction_type"),
        F.col("price"),
        F.col("store"),
    )


SUBSCRIPTION = ["original_transaction_id", "is_sandbox"]


def contributions(history: DataFrame) -> DataFrame:
    """History rows of subscriptions with what each adds: spend, payments, and the time of an anchor or billing issue."""
    ttype = F.col("transaction_type")
    paid = ttype.isin(*config.PAID_TYPES)
    micros = F.unix_micros(F.col("received_at"))
    return history.where(F.col("original_transaction_id") != "").withColumns({
        "_micros": micros,
        "_number": F.col("row_id").try_cast("bigint"),
        "_delta": F.when(paid, F.col("price")).when(ttype == "refund", -F.abs(F.col("price"))).otherwise(F.lit(0)).cast("decimal(38,6)"),
        "_paid": F.when(paid, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
        "_anchor_at": F.when(ttype.isin(*ANCHOR_TYPES), micros),
        "_issue_at": F.when(ttype == "billing_issue", micros),
    })


def with_history_flags(history: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Add recovered_from_billing, lifetime_spend and lifetime_payments to history rows.

    recovered: a renewal whose history (same subscription, received strictly
    earlier) has a billing issue after the latest renewal, new subscription or
    trial conversion, or an issue and no such anchor. lifetime: over rows ordered
    by arrival up to this row, paid prices minus refunds, and the number of paid
    rows; only on paid rows. Rows of one arrival time follow their id; those of
    webhooks are numbers, compared as such, after all others.

    Both are running aggregates per subscription computed by a sliced scan
    (`revlens.operators.running`), so one subscription with a huge history is
    spread over many tasks. "Strictly earlier" compares arrival times, so the
    last anchor and issue times are scanned over (subscription, arrival time)
    groups, which also collapses any pile of copies sharing one arrival time.

    `opening` holds rows of `opening_rows` that stand for earlier history; they are in the result, too.
    """
    keyed = contributions(history)
    if opening is not None:
        keyed = keyed.unionByName(opening, allowMissingColumns=True)
    unkeyed = history.where(F.col("original_transaction_id") == "")
    ttype = F.col("transaction_type")
    totals = running(
        keyed, SUBSCRIPTION, ["received_at", "_number", "row_id"], sums={"_spend": F.col("_delta"), "_payments": F.col("_paid")}
    )
    per_time = keyed.groupBy(*SUBSCRIPTION, "_micros").agg(
        F.max("_anchor_at").alias("_anchor_at"), F.max("_issue_at").alias("_issue_at")
    )
    earlier = running(
        per_time, SUBSCRIPTION, ["_micros"], maxes={"_last_anchor": F.col("_anchor_at"), "_last_issue": F.col("_issue_at")},
        inclusive=False,
    ).select(
        *[F.col(c).alias(f"_e_{c}") for c in SUBSCRIPTION], F.col("_micros").alias("_e_micros"), "_last_anchor", "_last_issue"
    )
    match = [F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in SUBSCRIPTION] + [F.col("_micros") == F.col("_e_micros")]
    joined = totals.join(earlier, match, "left")
    last_anchor, last_issue = F.col("_last_anchor"), F.col("_last_issue")
    recovered = (
        (ttype == "renewal")
        & ~is_true(F.upper(F.col("store")) == "STRIPE")
        & last_issue.isNotNull()
        & (last_anchor.isNull() | (last_issue > last_anchor))
    )
    paid = ttype.isin(*config.PAID_TYPES)
    flagged = joined.select(
        *history.columns,
        F.coalesce(recovered, F.lit(False)).alias("recovered_from_billing"),
        F.when(paid, round_money(F.col("_spend"))).alias("lifetime_spend"),
        F.when(paid, F.col("_payments").cast("bigint")).alias("lifetime_payments"),
    )
    rest = unkeyed.select(
        "*",
        F.lit(False).alias("recovered_from_billing"),
        F.lit(None).cast("decimal(18,2)").alias("lifetime_spend"),
        F.lit(None).cast("bigint").alias("lifetime_payments"),
    )
    return flagged.unionByName(rest)


def subscription_states(rows: DataFrame) -> DataFrame:
    """What later events of each subscription need to know of the history in `rows` (see `contributions`).

    Totals, the last row's place in the order, and the latest anchor and billing issue: of all
    rows, and of those received before the last arrival time.
    """
    last = rows.groupBy(*SUBSCRIPTION).agg(
        F.max(F.struct("received_at", "_number", "row_id")).alias("last"),
        F.sum("_delta").cast("decimal(38,6)").alias("spend"), F.sum("_paid").alias("payments"),
        F.max("_anchor_at").alias("anchor_at"), F.max("_issue_at").alias("issue_at"),
    )
    ends = last.select(*SUBSCRIPTION, F.col("last.received_at").alias("_end"))
    earlier = rows.join(ends, SUBSCRIPTION).where(F.col("received_at") < F.col("_end")).groupBy(*SUBSCRIPTION).agg(
        F.max("_anchor_at").alias("earlier_anchor_at"), F.max("_issue_at").alias("earlier_issue_at")
    )
    return last.join(earlier, SUBSCRIPTION, "left")


def opening_rows(states: DataFrame) -> DataFrame:
    """Two rows per subscription that add up to its stored state, in the columns of `contributions`."""

    def row(at: Column, number: Column, row_id: Column, delta: Column, paid: Column, anchor: str, issue: str) -> Column:
        return F.struct(
            at.alias("received_at"), number.alias("_number"), row_id.alias("row_id"), delta.cast("decimal(38,6)").alias("_delta"),
            paid.cast("bigint").alias("_paid"), F.col(anchor).alias("_anchor_at"), F.col(issue).alias("_issue_at"),
        )

    just_before = F.timestamp_micros(F.unix_micros("last.received_at") - 1)
    nothing = F.lit(None).cast("bigint")
    both = F.array(
        row(F.col("last.received_at"), F.col("last._number"), F.col("last.row_id"), F.col("spend"), F.col("payments"), "anchor_at", "issue_at"),
        row(just_before, nothing, F.lit(""), F.lit(0), F.lit(0), "earlier_anchor_at", "earlier_issue_at"),
    )
    return states.select(*SUBSCRIPTION, F.explode(both).alias("r")).select(
        *SUBSCRIPTION, "r.*", F.unix_micros("r.received_at").alias("_micros"), F.lit(False).alias("is_new")
    )


def billing_recovery_flags(ledger: DataFrame) -> DataFrame:
    """Recovery flag of every renewal in the ledger."""
    flags = with_history_flags(history_rows(ledger, F.col("event_id"), False))
    return flags.where(F.col("transaction_type") == "renewal").select(
        F.col("row_id").alias("event_id"), "recovered_from_billing"
    )


def running_lifetime_spend(ledger: DataFrame) -> DataFrame:
    """Running lifetime spend and payment count at each ledger row (NULL off paid rows)."""
    flags = with_history_flags(history_rows(ledger, F.col("event_id"), False))
    return flags.select(F.col("row_id").alias("event_id"), "lifetime_spend", "lifetime_payments")


def _with_flags(new_rows: DataFrame, row_id: str, flagged: DataFrame) -> DataFrame:
    flags = flagged.where(F.col("is_new")).select(
        F.col("row_id").alias("_hist_id"), "recovered_from_billing", "lifetime_spend", "lifetime_payments"
    )
    return new_rows.join(flags, F.col(row_id).cast("string") == F.col("_hist_id"), "left").drop("_hist_id")


def enrich_new_rows(new_rows: DataFrame, ledger: DataFrame, row_id: str) -> DataFrame:
    """Recovery flag and lifetime totals of new rows over stored plus new history.

    Only the stored history of subscriptions present in the new rows is read.
    """
    new_hist = history_rows(new_rows, F.col(row_id), True)
    touched = new_hist.where(F.col("original_transaction_id") != "").select(*SUBSCRIPTION).distinct()
    stored_hist = history_rows(ledger, F.col("event_id"), False).join(touched, SUBSCRIPTION, "left_semi")
    return _with_flags(new_rows, row_id, with_history_flags(stored_hist.unionByName(new_hist)))


def enrich_from_states(new_rows: DataFrame, states: DataFrame, ledger: Callable[[], DataFrame], row_id: str) -> DataFrame:
    """The same from the stored states of the subscriptions in the new rows, without their history.

    The ledger is read only if a row belongs before the last one that its subscription's
    state covers, and then only for such subscriptions.
    """
    new_hist = history_rows(new_rows, F.col(row_id), True)
    first = contributions(new_hist).groupBy(*SUBSCRIPTION).agg(F.min(F.struct("received_at", "_number", "row_id")).alias("first"))
    late = first.join(states, SUBSCRIPTION).where(F.col("first") < F.col("last")).select(*SUBSCRIPTION)
    history = new_hist
    if not late.isEmpty():
        history = history.unionByName(history_rows(ledger(), F.col("event_id"), False).join(late, SUBSCRIPTION, "left_semi"))
        states = states.join(late, SUBSCRIPTION, "left_anti")
    return _with_flags(new_rows, row_id, with_history_flags(history, opening_rows(states)))


SUB_INGEST_COLUMNS = [
    "event_id", "event_type", "transaction_type", "app_name", "product_id", "price", "proceeds", "currency",
    "store", "environment", "country_code", "received_at", "purchased_at_ms", "app_user_id",
    "original_transaction_id", "is_sandbox", "recovered_from_billing", "lifetime_spend", "lifetime_payments",
]


def subscription_candidates(webhooks: DataFrame, rules: DataFrame) -> DataFrame:
    """Classified webhooks as ledger rows with app label, arrival time and dedupe key."""
    classified = with_store_app(classify_subscription_events(webhooks), rules)
    rows = subscription_ledger_rows(classified, ("received_at", "app_name"))
    return rows.withColumn(
        "dedupe_key", subscription_key(F.col("original_transaction_id"), F.col("transaction_type"), F.col("purchased_at_ms"))
    )


def ledger_keys(rows: DataFrame) -> DataFrame:
    """Every key by which the ledger recognises a row again, one per row: of the event, the subscription and billing."""
    keys = F.array(
        F.concat(F.lit("event|"), F.col("event_id")),
        subscription_key(or_empty(F.col("original_transaction_id")), F.col("transaction_type"), F.col("purchased_at_ms")),
        billing_key(F.col("stripe_dedupe_key"), F.col("transaction_type")),
    )
    return rows.select(F.explode(keys).alias("key")).where(F.col("key").isNotNull())


def subscription_webhook_ingest(webhooks: DataFrame, ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """New ledger rows from landed subscription webhooks."""
    cands = materialize(subscription_candidates(webhooks, rules))
    kept = materialize(first_arrivals(cands, stored_subscription_keys(ledger), "event_id"))
    enriched = enrich_new_rows(kept, ledger, "event_id")
    return enriched.select(*SUB_INGEST_COLUMNS)


def subscription_webhook_rejects(webhooks: DataFrame, ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Webhooks that give no new ledger row, with the first reason that applies."""
    early = webhooks.withColumn("reason", subscription_reject_reason()).where(F.col("reason").isNotNull()).select(
        "event_id", "type", "reason"
    )
    cands = materialize(subscription_candidates(webhooks, rules))
    dup = losing_candidates(cands, stored_subscription_keys(ledger), "event_id").select(
        "event_id", F.col("event_type").alias("type"), F.lit("duplicate").alias("reason")
    )
    return early.unionByName(dup)


# Billing envelopes


BILLING_INGEST_COLUMNS = [
    "envelope_id", "event_type", "transaction_type", "app_name", "product_id", "price", "currency", "country_code",
    "received_at", "purchased_at_ms", "app_user_id", "original_transaction_id", "is_sandbox", "stripe_dedupe_key",
    "lifetime_spend", "lifetime_payments",
]


def billing_candidates(envelopes: DataFrame, invoices: DataFrame, products: DataFrame, rules: DataFrame) -> DataFrame:
    """Each routed envelope's object mapped to a ledger row; envelopes the mapping drops are absent."""
    objs = billing.envelope_objects(envelopes).withColumn("created", F.coalesce(F.col("created"), F.col("_env_created")))
    live = F.col("_env_livemode")
    inv = billing.invoice_ledger_rows(objs.where(F.col("_env_route") == "invoice"), products, rules, live, paid_only=False)
    ch = billing.charge_ledger_rows(objs.where(F.col("_env_route") == "charge"), rules, live)
    rf = billing.refund_ledger_rows(objs.where(F.col("_env_route") == "refund"), invoices, products, rules, live)
    rows = inv.unionByName(ch, allowMissingColumns=True).unionByName(rf, allowMissingColumns=True)
    # Identical copies of one delivery (same envelope id and arrival time) map to identical
    # rows; a hash distinct keeps one, so the delivery gives one candidate.
    return rows.select(
        F.col("_env_id").alias("envelope_id"),
        F.col("_env_received_at").alias("received_at"),
        F.col("_env_type").alias("envelope_type"),
        *billing.LEDGER_ROW,
    ).withColumn("dedupe_key", billing_key(F.col("stripe_dedupe_key"), F.col("transaction_type"))).distinct()


def billing_webhook_ingest(envelopes: DataFrame, invoices: DataFrame, products: DataFrame, rules: DataFrame,
                           ledger: DataFrame) -> DataFrame:
    """New ledger rows from landed billing envelopes, without double counting."""
    cands = materialize(billing_candidates(envelopes, invoices, products, rules))
    kept = materialize(first_arrivals(cands, stored_billing_keys(ledger), "envelope_id"))
    enriched = enrich_new_rows(kept.withColumn("_rid", F.concat_ws("@", "envelope_id", F.col("received_at").cast("string"))), ledger, "_rid")
    return enriched.select(*BILLING_INGEST_COLUMNS, "proceeds", "price_local", "store", "environment")


def billing_webhook_rejects(envelopes: DataFrame, invoices: DataFrame, products: DataFrame, rules: DataFrame,
                            ledger: DataFrame) -> DataFrame:
    """Every delivery that gives no ledger row, with the first reason that applies."""
    obj = F.col("data.object")
    routed = F.col("type").isin(*[t for t, _ in config.BILLING_ROUTES])
    is_invoice = F.col("type").isin("invoice.paid", "invoice.payment_succeeded")
    is_charge = F.col("type") == "charge.succeeded"
    reason = (
        F.when(~routed, F.lit("ignored_type"))
        .when(is_invoice & ~is_true(obj["amount_paid"] > 0), F.lit("zero_invoice"))
        .when(is_charge & (nonempty(obj["invoice"]).isNotNull()), F.lit("invoiced_charge"))
        .when(is_charge & (is_true(obj["amount"] == 0) | ~is_true(obj["status"] == "succeeded")), F.lit("unsuccessful_charge"))
    )
    # One row per delivery: identical copies (same id and arrival time) collapse.
    early = envelopes.select(
        F.col("id").alias("envelope_id"), F.col("received_at").alias("delivered_at"), "type", reason.alias("reason")
    ).where(F.col("reason").isNotNull()).distinct()
    cands = materialize(billing_candidates(envelopes, invoices, products, rules))
    dup = losing_candidates(cands, stored_billing_keys(ledger), "envelope_id").select(
        "envelope_id",
        F.col("received_at").alias("delivered_at"),
        F.col("envelope_type").alias("type"),
        F.lit("duplicate").alias("reason"),
    )
    return early.unionByName(dup)


# Store history


HISTORY_COLUMNS = [
    "event_id", "transaction_type", "app_name", "product_id", "price", "proceeds", "received_at", "purchased_at_ms",
    "app_user_id", "original_transaction_id", "is_sandbox", "backfilled",
]


def missing_store_events(events: DataFrame, webhooks: DataFrame, ledger: DataFrame, apps: DataFrame) -> DataFrame:
    """Events of the revenue log that neither the ledger nor a landed webhook has, as ledger rows.

    They are classified like webhooks; the log names no store and spells period types
    in either case. Sandbox events count too.
    """
    columns = ["event_id", "app_id", "otid", "user_id", "name", "ts", "purchased_at", "product_id", "period_type",
               "is_trial_conversion", "is_sandbox", "price", "proceeds"]
    logged = events.where(nonempty(F.col("otid")).isNotNull()).select(*columns).distinct()
    as_webhooks = logged.withColumns({
        "type": F.col("name"),
        "data": F.struct(
            F.lit(None).cast("string").alias("store"), "price", F.upper("period_type").alias("periodType"),
            F.col("is_trial_conversion").alias("isTrialConversion"),
        ),
    })
    candidates = classify_subscription_events(as_webhooks).select(
        "event_id", "transaction_type", "app_id", "product_id", "price", "proceeds",
        F.col("ts").alias("received_at"),
        F.unix_millis("purchased_at").alias("purchased_at_ms"),
        F.col("user_id").alias("app_user_id"),
        F.col("otid").alias("original_transaction_id"),
        "is_sandbox",
        F.lit(True).alias("backfilled"),
    )
    candidates = materialize(candidates.withColumn(
        "dedupe_key", subscription_key(F.col("original_transaction_id"), F.col("transaction_type"), F.col("purchased_at_ms"))
    ))
    landed = subscription_ledger_rows(classify_subscription_events(webhooks))
    known = stored_subscription_keys(ledger).unionByName(stored_subscription_keys(landed))
    names = apps.select("app_id", "app_name")
    return (
        first_arrivals(candidates, known, "event_id")
        .join(names, "app_id", "left")
        .withColumn("app_name", F.coalesce("app_name", F.lit("Unknown")))
        .select(*HISTORY_COLUMNS)
    )


def dedupe_ledger(webhooks: DataFrame, envelopes: DataFrame, invoices: DataFrame, products: DataFrame,
                  rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """Surviving first arrivals of both providers' candidates, with their dedupe key."""
    sub = subscription_candidates(webhooks, rules).select(
        F.lit("sub").alias("source"), F.col("event_id").cast("string").alias("source_id"), "transaction_type",
        "dedupe_key", "received_at",
    )
    bill = billing_candidates(envelopes, invoices, products, rules).select(
        F.lit("billing").alias("source"), F.col("envelope_id").alias("source_id"), "transaction_type", "dedupe_key",
        "received_at",
    )
    kept_sub = first_arrivals(materialize(sub), stored_subscription_keys(ledger), "source_id")
    kept_bill = first_arrivals(materialize(bill), stored_billing_keys(ledger), "source_id")
    return kept_sub.unionByName(kept_bill).select("source", "source_id", "transaction_type", "dedupe_key")


def unified_ledger(ledger: DataFrame, sub_rows: DataFrame, billing_rows: DataFrame) -> DataFrame:
    """Stored rows plus both providers' new rows, tagged with their source."""
    cols = ["transaction_type", "store", "app_name", "price", "original_transaction_id", "received_at", "is_sandbox"]
    stored = ledger.select(F.lit("stored").alias("source"), F.col("event_id").alias("source_id"), *cols)
    sub = sub_rows.select(F.lit("sub").alias("source"), F.col("event_id").cast("string").alias("source_id"), *cols)
    bill = billing_rows.select(F.lit("billing").alias("source"), F.col("envelope_id").alias("source_id"), *cols)
    return stored.unionByName(sub).unionByName(bill)


# Daily revenue


def daily_revenue(ledger: DataFrame) -> DataFrame:
    """Sales and refunds of production rows per UTC day of receipt and app. Totals of parts of a ledger add up."""
    sale = F.col("transaction_type").isin(*config.PAID_TYPES)
    gross, refunded = F.when(sale, F.col("price")), F.when(~sale, F.abs("price"))
    return feed_rows(ledger).groupBy(utc_date(F.col("received_at")).alias("day"), "app_name").agg(
        F.count_if(sale).alias("sales"),
        F.count_if(~sale).alias("refunds"),
        F.coalesce(F.sum(gross), F.lit(0)).cast(MONEY).alias("gross"),
        F.coalesce(F.sum(refunded), F.lit(0)).cast(MONEY).alias("refunded"),
    )


def added_up(parts: DataFrame) -> DataFrame:
    """Daily revenue of several parts of a ledger as one table, with the net."""
    sums = parts.groupBy("day", "app_name").agg(
        F.sum("sales").alias("sales"), F.sum("refunds").alias("refunds"),
        F.sum("gross").cast(MONEY).alias("gross"), F.sum("refunded").cast(MONEY).alias("refunded"),
    )
    return sums.withColumn("net", (F.col("gross") - F.col("refunded")).cast(MONEY))


# Activity feed


def feed_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where((F.col("is_sandbox") == F.lit(False)) & F.col("transaction_type").isin(*config.FEED_TYPES))


FEED_COLUMNS = ["event_id", "received_at", "transaction_type", "app_name", "price"]


def _ranked(top: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("received_at").desc(), F.col("event_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *FEED_COLUMNS)


# Days before the newest row that a page is looked for in, one after the other, before the whole ledger.
FEED_DAYS = (1, 7, 60)


def _page(ledger: DataFrame, n: int, before: Column | None = None, newest: datetime | None = None) -> DataFrame:
    """The n newest feed rows among those that fit `before`, from as few of the newest days as hold so many.

    The time bound reaches the scan; a ledger in folders by `day` only opens those of the days looked at.
    """
    rows = feed_rows(ledger) if before is None else feed_rows(ledger).where(before)
    newest = newest or rows.agg(F.max("received_at")).first()[0]
    if newest is not None:
        for days in FEED_DAYS:
            since = newest - timedelta(days=days)
            some = rows.where(F.col("received_at") >= F.lit(since))
            if "day" in ledger.columns:
                some = some.where(F.col("day") >= utc_date(F.lit(since)))
            if some.limit(n).count() == n:
                rows = some
                break
    return _ranked(rows.orderBy(F.col("received_at").desc(), F.col("event_id").desc()).limit(n))


def activity_feed(ledger: DataFrame, n: int = config.FEED_SIZE) -> DataFrame:
    """Newest n production sales, renewals and refunds (top-k, then ranked)."""
    return _page(ledger, n)


def activity_history(ledger: DataFrame, cursor: tuple | None = None, n: int = config.FEED_SIZE) -> DataFrame:
    """The n feed rows right after a (received_at, event_id) cursor, newest first.

    The default cursor is the last row of the first page.
    """
    if cursor is None:
        last = activity_feed(ledger, n).orderBy(F.col("rank").desc()).select("received_at", "event_id").first()
        if last is None:
            return _ranked(feed_rows(ledger).limit(0))
        cursor = (last["received_at"], last["event_id"])
    at, eid = cursor
    before = (F.col("received_at") < F.lit(at)) | ((F.col("received_at") == F.lit(at)) & (F.col("event_id") < F.lit(eid)))
    return _page(ledger, n, before, at)


# Repair of rows stored twice


def duplicate_repair(ledger: DataFrame) -> DataFrame:
    """The ledger without events that were stored twice, with flags and totals set anew, and `changed` where they differed.

    Of rows with one dedupe key (the billing key, else the subscription key) the first by arrival and id
    stays; rows without a key all stay. Recovery flags are set on renewals only.
    """
    key = F.coalesce(
        F.concat(F.lit("billing|"), billing_key(F.col("stripe_dedupe_key"), F.col("transaction_type"))),
        subscription_key(or_empty(F.col("original_transaction_id")), F.col("transaction_type"), F.col("purchased_at_ms")),
    )
    keyed = ledger.withColumn("_key", key)
    order = F.struct("received_at", "event_id")
    first = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min(order).alias("_first"))
    joined = keyed.join(first, "_key", "left")
    kept = joined.where(F.col("_first").isNull() | (order == F.col("_first"))).drop("_key", "_first")
    fresh = ["recovered_from_billing", "lifetime_spend", "lifetime_payments"]
    stored = kept.withColumnsRenamed({c: f"_stored_{c}" for c in fresh}).withColumns({"row_id": F.col("event_id"), "is_new": F.lit(False)})
    flagged = with_history_flags(materialize(stored, "kept"))
    renewal = is_true(F.col("transaction_type") == "renewal")
    flag = F.when(renewal, F.col("recovered_from_billing")).otherwise(F.col("_stored_recovered_from_billing"))
    repaired = flagged.withColumn("recovered_from_billing", flag)
    same = [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in fresh]
    return repaired.withColumn("changed", ~(same[0] & same[1] & same[2])).select(*ledger.columns, "changed")


# Legacy repair

LEGACY_LABEL = r"^(live:|test:)?price_"
PRICE_ID = r"price_[A-Za-z0-9]+"


def repair_actions(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Each ledger row with its repair action and new label (for billing-store rows)."""
    prices = exact_lookup(rules, "price").select(F.col("key").alias("_price"), F.col("label").alias("_label"))
    stripe = F.col("store") == "STRIPE"
    legacy = F.col("app_name").rlike(LEGACY_LABEL) | (F.col("app_name") == "Stripe Web")
    df = ledger.withColumn("_price", F.regexp_extract(or_empty(F.col("product_id")), PRICE_ID, 0))
    df = df.join(prices, "_price", "left")
    action = (
        F.when(~is_true(stripe), F.lit("untouched"))
        .when(is_true(F.col("backfilled")), F.lit("deleted"))
        .when(is_true(legacy) & F.col("_label").isNotNull(), F.lit("relabeled"))
        .when(is_true(legacy), F.lit("skipped"))
        .otherwise(F.lit("already_clean"))
    )
    return df.withColumn("action", action)


def legacy_ledger_repair(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """The repaired ledger: backfilled billing rows removed, raw price labels replaced."""
    acted = repair_actions(ledger, rules).where(F.col("action") != "deleted")
    relabel = F.col("action") == "relabeled"
    return acted.withColumns(
        {
            "app_name": F.when(relabel, F.col("_label")).otherwise(F.col("app_name")),
            "relabeled_from_legacy": F.when(relabel, F.lit(True)).otherwise(F.col("relabeled_from_legacy")),
        }
    ).drop("_price", "_label", "action")


def legacy_repair_counts(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    acted = repair_actions(ledger, rules).where(F.col("store") == "STRIPE")
    a = F.col("action")
    return acted.agg(
        F.count(F.lit(1)).alias("stripe_rows"),
        F.count_if(a == "relabeled").alias("relabeled"),
        F.count_if(a == "deleted").alias("deleted"),
        F.count_if(a == "skipped").alias("skipped"),
        F.count_if(a == "already_clean").alias("already_clean"),
    )
