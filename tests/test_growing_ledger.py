"""Ingest runs that add to a stored ledger: repeated input adds nothing, and streamed totals equal the ledger's."""

import re
from datetime import datetime, timezone
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from revlens import reports
from revlens.operators import billing, ledger
from revlens.sources import Tables

from compare import same_rows


def test_live_revenue_equals_that_of_the_whole_ledger(spark, odd):
    whole = ledger.added_up(ledger.daily_revenue(reports.unified_ledger_build(spark, odd)))
    ok, why = same_rows(reports.live_daily_revenue(spark, odd).select(*whole.columns).collect(), whole.collect())
    assert ok, why


def test_audit_names_each_difference(spark, odd):
    """Ledger rows are changed on purpose: one is repeated, one gets another price, one another type, one goes."""
    t = Tables(spark, odd)
    expected = reports.invoice_ledger_rows(spark, odd).orderBy("stripe_dedupe_key").limit(5).select(
        "stripe_dedupe_key", "transaction_type", "price")
    keys = [r[0] for r in expected.collect()]
    key = F.col("stripe_dedupe_key")
    stored = (
        expected.where(key != keys[3])
        .withColumn("price", F.when(key == keys[1], F.col("price") + 1).otherwise(F.col("price")))
        .withColumn("transaction_type", F.when(key == keys[2], "other").otherwise(F.col("transaction_type")))
    )
    stored = stored.unionAll(stored.where(key == keys[0])).unionAll(stored.where(key == keys[4]).withColumn("stripe_dedupe_key", F.lit("unknown")))
    audit = billing.billing_ledger_audit(t.invoices, t.charges, t.products, t.label_rules, stored)
    got = {r["stripe_dedupe_key"]: r["status"] for r in audit.where(key.isin(*keys, "unknown") & (F.col("kind") == "sale")).collect()}
    assert got == dict(zip(keys, ["stored_twice", "amount_differs", "type_differs", "missing", "ok"])) | {"unknown": "unexpected"}


EVENTS = "event_id bigint, received_at timestamp, type string, price decimal(18,6), otid string"


def made_up_webhooks(spark, rows):
    """Webhooks made up for the test, in the provider's layout."""
    data = ", ".join([
        "'APP_STORE' store", "'PRODUCTION' environment", "'b' bundleId", "'p' productId", "'NORMAL' periodType", "false isTrialConversion",
        "price", "price proceeds", "price priceInPurchasedCurrency", "'USD' currencyCode", "'US' countryCode",
        "cast(event_id as string) purchasedAt", "'u' originalAppUserId", "otid originalTransactionId",
    ])
    return spark.createDataFrame(rows, EVENTS).selectExpr("event_id", "received_at", "type", f"struct({data}) data")
