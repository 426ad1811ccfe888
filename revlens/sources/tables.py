"""Table access.

Each stored table is one Parquet dataset under a base folder. Landed webhook
folders and nested billing objects are read with declared schemas, never by
inference, so that a stream and a batch read see the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

SUB_WEBHOOK_DATA = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("bundleId", T.StringType()),
        T.StructField("productId", T.StringType()),
        T.StructField("periodType", T.StringType()),
        T.StructField("isTrialConversion", T.BooleanType()),
        T.StructField("price", MONEY),
        T.StructField("proceeds", MONEY),
        T.StructField("priceInPurchasedCurrency", MONEY),
        T.StructField("currencyCode", T.StringType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("purchasedAt", T.StringType()),
        T.StructField("originalAppUserId", T.StringType()),
        T.StructField("originalTransactionId", T.StringType()),
    ]
)

SUB_WEBHOOKS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("data", SUB_WEBHOOK_DATA),
    ]
)

STR_MAP = T.MapType(T.StringType(), T.StringType())

INVOICE_LINES = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "price",
                            T.StructType([T.StructField("id", T.StringType()), T.StructField("product", T.StringType())]),
                        ),
                        T.StructField(
                            "plan",
                            T.StructType(
                                [
                                    T.StructField("id", T.StringType()),
                                    T.StructField("product", T.StringType()),
                                    T.StructField("trial_period_days", T.IntegerType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "period",
                            T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]),
                        ),
                    ]
                )
            ),
        )
    ]
)

SUBSCRIPTION_DETAILS = T.StructType([T.StructField("metadata", STR_MAP)])
BILLING_DETAILS = T.StructType(
    [T.StructField("address", T.StructType([T.StructField("country", T.StringType())]))]
)

BILLING_OBJECT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("object", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("livemode", T.BooleanType()),
        T.StructField("customer", T.StringType()),
        T.StructField("subscription", T.StringType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("billing_reason", T.StringType()),
        T.StructField("amount_paid", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("amount_refunded", T.LongType()),
        T.StructField("refunded", T.BooleanType()),
        T.StructField("currency", T.StringType()),
        T.StructField("account_country", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("metadata", STR_MAP),
        T.StructField("subscription_details", SUBSCRIPTION_DETAILS),
        T.StructField("lines", INVOICE_LINES),
        T.StructField("billing_details", BILLING_DETAILS),
    ]
)

BILLING_EVENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("livemode", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("data", T.StructType([T.StructField("object", BILLING_OBJECT)])),
    ]
)

SPEND_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("period", T.StringType()),
        T.StructField(
            "rows",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(name, T.StringType())
                        for name in ("app", "day", "date", "country", "network", "network_cost")
                    ]
                )
            ),
        ),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("proceeds", MONEY),
        T.StructField("price_local", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("purchased_at_ms", T.LongType()),
        T.StructField("is_trial_conversion", T.BooleanType()),
        T.StructField("app_user_id", T.StringType()),
        T.StructField("original_transaction_id", T.StringType()),
        T.StructField("is_sandbox", T.BooleanType()),
        T.StructField("recovered_from_billing", T.BooleanType()),
        T.StructField("lifetime_spend", MONEY),
        T.StructField("lifetime_payments", T.LongType()),
        T.StructField("stripe_dedupe_key", T.StringType()),
        T.StructField("backfilled", T.BooleanType()),
        T.StructField("relabeled_from_legacy", T.BooleanType()),
    ]
)

# Tables read with a declared schema; the rest carry their schema in Parquet.
DECLARED = {
    "sub_webhooks": SUB_WEBHOOKS,
    "billing_events": BILLING_EVENTS,
    "spend_reports": SPEND_REPORTS,
    "ledger": LEDGER,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table from `base`."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


@dataclass
class Tables:
    """Lazy access to every table of one data folder.

    With `only_apps`, tables that have an app_id give the rows of these apps only; the filter reaches the
    scan. Reports accept such a view in place of the folder, and then cover these apps.
    """

    spark: SparkSession
    base: str
    only_apps: tuple[int, ...] | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = read_table(self.spark, self.base, name)
        return table if self.only_apps is None or "app_id" not in table.columns else table.where(F.col("app_id").isin(*self.only_apps))

    def path(self, name: str) -> str:
        return table_path(self.base, name)
