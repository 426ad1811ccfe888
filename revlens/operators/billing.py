"""Web-billing objects to ledger rows: invoices, standalone charges and refunds.

Invoices own subscription sales; a charge becomes a sale only when it has no
invoice, so no sale has two owners. Refunds follow the charge to its invoice for
subscription, price and product. Product names come from the catalogue by a
left join that adaptive execution broadcasts when the catalogue is small.

Every mapper takes an "object" DataFrame with the billing API's field names, so
the same code maps stored history (backfill) and landed webhook envelopes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.exprs import first_nonempty, is_true, nonempty, or_empty
from revlens.functions.rules import with_label


def route_billing_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose type has a path (invoice, charge or refund), one row per delivery."""
    routes = F.create_map(*[x for t, r in config.BILLING_ROUTES for x in (F.lit(t), F.lit(r))])
    route = F.element_at(routes, F.col("type"))
    return envelopes.where(F.col("type").isin(*[t for t, _ in config.BILLING_ROUTES])).select(
        F.col("id").alias("envelope_id"),
        F.col("received_at").alias("delivered_at"),
        route.alias("route"),
        F.col("data.object.id").alias("object_id"),
        is_true(F.col("livemode") == F.lit(False)).alias("is_sandbox"),
    )


def invoice_metadata() -> Column:
    """Subscription metadata when present (even if empty), else the invoice's own."""
    sub_meta = F.col("subscription_details.metadata")
    return F.when(sub_meta.isNotNull(), sub_meta).otherwise(F.col("metadata"))


def first_line() -> Column:
    return F.get(F.col("lines.data"), 0)


def invoice_transaction_type() -> Column:
    line = first_line()
    trial_line = line["period"].isNotNull() & is_true(line["plan"]["trial_period_days"] > 0)
    offer = F.try_element_at(F.col("subscription_details.metadata"), F.lit("_sw_offer_kind"))
    trial = trial_line | is_true(offer == "trial")
    reason = F.col("billing_reason")
    return (
        F.when(reason == "subscription_create", F.when(trial, F.lit("trial_to_paid")).otherwise(F.lit("new_subscription")))
        .when(reason.isin("manual", "subscription_threshold"), F.lit("one_time_purchase"))
        .otherwise(F.lit("renewal"))
    )


def classify_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices with a positive amount and their ledger transaction type."""
    return invoices.where(F.col("amount_paid") > 0).withColumn("transaction_type", invoice_transaction_type())


def _meta(meta: Column, key: str) -> Column:
    return F.try_element_at(meta, F.lit(key))


def identity_columns(meta: Column, subscription: Column | None, livemode: Column) -> dict[str, Column]:
    """Subscription key, user id and sandbox flag by the provider's fallbacks."""
    parts = [subscription] if subscription is not None else []
    otid = first_nonempty(*parts, F.col("customer"), F.col("id"))
    user = first_nonempty(
        _meta(meta, "gw_uid"), _meta(meta, "_sw_app_user_id"), _meta(meta, "handle"), F.col("customer")
    )
    sandbox = is_true(livemode == F.lit(False))
    return {
        "original_transaction_id": or_empty(otid),
        "app_user_id": or_empty(user),
        "is_sandbox": sandbox,
        "environment": F.when(sandbox, F.lit("SANDBOX")).otherwise(F.lit("PRODUCTION")),
    }


def with_app_label(df: DataFrame, rules: DataFrame, meta: Column, name: Column) -> DataFrame:
    """Add app_name: exact application id rule, then ordered name rules, then the name, then Stripe."""
    app_ref = or_empty(first_nonempty(_meta(meta, "_sw_initiating_application_id"), _meta(meta, "_sw_application_id")))
    df = with_label(df.withColumns({"_app_ref": app_ref, "_app_text": name}), rules, "billing", F.col("_app_ref"), "_by_ref", ("exact",), lower_keywords=False)
    df = with_label(df, rules, "billing", F.lower(or_empty(F.col("_app_text"))), "_by_name", ("any", "all", "prefix"))
    named = F.coalesce("_by_ref", "_by_name", nonempty(F.col("_app_text")), F.lit("Stripe"))
    return df.withColumn("app_name", named).drop("_app_ref", "_app_text", "_by_ref", "_by_name")


def _product_names(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("_product"), nonempty(F.col("name")).alias("_product_name"))


def _currency() -> Column:
    return F.coalesce(nonempty(F.upper(F.col("currency"))), F.lit("USD"))


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,6)")


LEDGER_ROW = [
    "id", "event_type", "transaction_type", "app_name", "product_id", "price", "proceeds", "price_local",
    "currency", "store", "country_code", "purchased_at_ms", "app_user_id", "original_transaction_id",
    "is_sandbox", "environment", "stripe_dedupe_key",
]


def invoice_ledger_rows(invoices: DataFrame, products: DataFrame, rules: DataFrame,
                        livemode: Column | None = None, paid_only: bool = True) -> DataFrame:
    """Ledger rows of paid invoices with a positive amount."""
    df = classify_invoices(invoices)
    if paid_only:
        df = df.where(F.col("status") == "paid")
    line = first_line()
    df = df.withColumns(
        {
            "_meta": invoice_metadata(),
            "_price_id": first_nonempty(line["price"]["id"], line["plan"]["id"]),
            "_product": F.coalesce(line["price"]["product"], line["plan"]["product"]),
        }
    ).join(_product_names(products), "_product", "left")
    df = with_app_label(df, rules, F.col("_meta"), F.col("_product_name"))
    amount = _money(F.col("amount_paid"))
    ident = identity_columns(F.col("_meta"), F.col("subscription"), F.col("livemode") if livemode is None else livemode)
    return df.select(
        "id",
        F.lit("invoice.paid").alias("event_type"),
        "transaction_type",
        "app_name",
        or_empty(first_nonempty(F.col("_price_id"), F.col("_product_name"))).alias("product_id"),
        amount.alias("price"),
        amount.alias("proceeds"),
        amount.alias("price_local"),
        _currency().alias("currency"),
        F.lit("STRIPE").alias("store"),
        or_empty(nonempty(F.upper(F.col("account_country")))).alias("country_code"),
        (F.col("created") * 1000).alias("purchased_at_ms"),
        *[c.alias(n) for n, c in ident.items()],
        F.col("id").alias("stripe_dedupe_key"),
        *[c for c in df.columns if c.startswith("_env_")],
    ).select(*LEDGER_ROW, *[c for c in df.columns if c.startswith("_env_")])


def standalone_charges(charges: DataFrame) -> DataFrame:
    """Succeeded, non-zero charges that no invoice owns."""
    return charges.where(
        (F.col("status") == "succeeded") & (F.col("amount") > 0) & (F.col("invoice").isNull() | (F.col("invoice") == ""))
    )


def charge_ledger_rows(charges: DataFrame, rules: DataFrame, livemode: Column | None = None) -> DataFrame:
    """Ledger sales of standalone charges."""
    df = with_app_label(standalone_charges(charges), rules, F.col("metadata"), F.col("description"))
    plan = or_empty(_meta(F.col("metadata"), "plan"))
    amount = _money(F.col("amount"))
    ident = identity_columns(F.col("metadata"), None, F.col("livemode") if livemode is None else livemode)
    product = F.when(plan != "", F.concat(F.lit("stripe_charge:"), plan)).otherwise(or_empty(nonempty(F.col("description"))))
    extra = [c for c in df.columns if c.startswith("_env_")]
    return df.select(
        "id",
        F.lit("charge.succeeded").alias("event_type"),
        F.when(plan != "", F.lit("new_subscription")).otherwise(F.lit("one_time_purchase")).alias("transaction_type"),
        "app_name",
        product.alias("product_id"),
        amount.alias("price"),
        amount.alias("proceeds"),
        amount.alias("price_local"),
        _currency().alias("currency"),
        F.lit("STRIPE").alias("store"),
        or_empty(nonempty(F.upper(F.col("billing_details.address.country")))).alias("country_code"),
        (F.col("created") * 1000).alias("purchased_at_ms"),
        *[c.alias(n) for n, c in ident.items()],
        F.col("id").alias("stripe_dedupe_key"),
        *extra,
    )


def refunded_charges(charges: DataFrame) -> DataFrame:
    return charges.where(is_true(F.col("refunded")) | is_true(F.col("amount_refunded") > 0))


def refund_ledger_rows(charges: DataFrame, invoices: DataFrame, products: DataFrame, rules: DataFrame,
                       livemode: Column | None = None) -> DataFrame:
    """Negative ledger rows of refunded charges, attributed through the charge's invoice.

    The row keeps the charge's creation time and id, so several partial refunds
    of one charge give one row.
    """
    line = first_line()
    inv = invoices.select(
        F.col("id").alias("_inv_id"),
        F.col("subscription").alias("_inv_subscription"),
        first_nonempty(line["price"]["id"], line["plan"]["id"]).alias("_inv_price_id"),
        F.coalesce(line["price"]["product"], line["plan"]["product"]).alias("_product"),
        F.col("subscription_details.metadata").alias("_inv_sub_meta"),
    ).join(_product_names(products), "_product", "left")
    df = refunded_charges(charges).join(inv, F.col("invoice") == F.col("_inv_id"), "left")
    found = F.col("_inv_id").isNotNull()
    meta = F.when(found & F.col("_inv_sub_meta").isNotNull(), F.col("_inv_sub_meta")).otherwise(F.col("metadata"))
    name = F.coalesce(F.when(found, F.col("_product_name")), nonempty(F.col("description")))
    refunded = F.when(is_true(F.col("amount_refunded") != 0), F.col("amount_refunded")).otherwise(F.col("amount"))
    amount = (-_money(F.abs(refunded))).cast("decimal(18,6)")
    df = with_app_label(df.withColumns({"_meta": meta, "_name": name}), rules, F.col("_meta"), F.col("_name"))
    ident = identity_columns(
        F.col("_meta"), F.when(found, F.col("_inv_subscription")), F.col("livemode") if livemode is None else livemode
    )
    extra = [c for c in df.columns if c.startswith("_env_")]
    return df.select(
        "id",
        F.lit("charge.refunded").alias("event_type"),
        F.lit("refund").alias("transaction_type"),
        "app_name",
        or_empty(first_nonempty(F.when(found, F.col("_inv_price_id")), F.col("_name"))).alias("product_id"),
        amount.alias("price"),
        amount.alias("proceeds"),
        amount.alias("price_local"),
        _currency().alias("currency"),
        F.lit("STRIPE").alias("store"),
        or_empty(nonempty(F.upper(F.col("billing_details.address.country")))).alias("country_code"),
        (F.col("created") * 1000).alias("purchased_at_ms"),
        *[c.alias(n) for n, c in ident.items()],
        F.col("id").alias("stripe_dedupe_key"),
        *extra,
    )


def billing_ledger_audit(invoices: DataFrame, charges: DataFrame, products: DataFrame, rules: DataFrame,
                         ledger: DataFrame) -> DataFrame:
    """Sales and refunds of the provider's history against the ledger, one row per key found on either side.

    Ledger rows without a provider key cannot be traced and are left out.
    """
    columns = ["stripe_dedupe_key", "transaction_type", "price"]
    expected = (
        invoice_ledger_rows(invoices, products, rules).select(*columns)
        .unionByName(charge_ledger_rows(charges, rules).select(*columns))
        .unionByName(refund_ledger_rows(charges, invoices, products, rules).select(*columns))
    )
    traced = ledger.where(nonempty(F.col("stripe_dedupe_key")).isNotNull()).select(*columns)
    stored = F.col("stored")
    kind = F.when(is_true(F.col("transaction_type") == "refund"), F.lit("refund")).otherwise(F.lit("sale"))

    def types(side: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(side, or_empty(F.col("transaction_type")))))

    sides = expected.withColumn("stored", F.lit(False)).unionByName(traced.withColumn("stored", F.lit(True)))
    compared = sides.groupBy("stripe_dedupe_key", kind.alias("kind")).agg(
        F.sum(F.when(~stored, F.col("price"))).cast("decimal(18,6)").alias("expected_price"),
        F.sum(F.when(stored, F.col("price"))).cast("decimal(18,6)").alias("stored_price"),
        F.count_if(stored).alias("stored_rows"),
        F.count_if(~stored).alias("expected_rows"),
        (types(stored) == types(~stored)).alias("same_types"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("expected_rows") == 0, "unexpected")
        .when(F.col("stored_rows") > 1, "stored_twice")
        .when(~F.col("expected_price").eqNullSafe(F.col("stored_price")), "amount_differs")
        .when(~F.col("same_types"), "type_differs")
        .otherwise("ok")
    )
    return compared.select("stripe_dedupe_key", "kind", "expected_price", "stored_price", "stored_rows", status.alias("status"))


def resolve_billing_identity(invoices: DataFrame, charges: DataFrame) -> DataFrame:
    """Subscription key, user id and sandbox flag of every invoice and charge."""
    inv_ident = identity_columns(invoice_metadata(), F.col("subscription"), F.col("livemode"))
    ch_ident = identity_columns(F.col("metadata"), None, F.col("livemode"))
    cols = ["original_transaction_id", "app_user_id", "is_sandbox", "environment"]
    a = invoices.select(F.lit("invoice").alias("kind"), "id", *[inv_ident[c].alias(c) for c in cols])
    b = charges.select(F.lit("charge").alias("kind"), "id", *[ch_ident[c].alias(c) for c in cols])
    return a.unionByName(b)


def label_billing_apps(invoices: DataFrame, charges: DataFrame, products: DataFrame, rules: DataFrame) -> DataFrame:
    """App name of every invoice (by its product name) and charge (by its description)."""
    line = first_line()
    inv = invoices.withColumn("_product", F.coalesce(line["price"]["product"], line["plan"]["product"])).join(
        _product_names(products), "_product", "left"
    )
    inv = with_app_label(inv, rules, invoice_metadata(), F.col("_product_name"))
    ch = with_app_label(charges, rules, F.col("metadata"), F.col("description"))
    return inv.select(F.lit("invoice").alias("kind"), "id", "app_name").unionByName(ch.select(F.lit("charge").alias("kind"), "id", "app_name"))


def envelope_objects(envelopes: DataFrame) -> DataFrame:
    """Routed envelopes with their object's fields at top level and the envelope's as `_env_*`."""
    routed = envelopes.where(F.col("type").isin(*[t for t, _ in config.BILLING_ROUTES]))
    routes = F.create_map(*[x for t, r in config.BILLING_ROUTES for x in (F.lit(t), F.lit(r))])
    return routed.select(
        F.col("id").alias("_env_id"),
        F.col("type").alias("_env_type"),
        F.col("created").alias("_env_created"),
        F.col("livemode").alias("_env_livemode"),
        F.col("received_at").alias("_env_received_at"),
        F.element_at(routes, F.col("type")).alias("_env_route"),
        "data.object.*",
    )
