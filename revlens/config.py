"""Defaults shared by the jobs: the job clock, vocabularies and report parameters."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

# Default job clock. Every operator takes as_of explicitly; nothing reads the wall clock.
AS_OF = datetime(2024, 7, 1, 12, 0, 0, tzinfo=timezone.utc)

# Revenue-log event names that are sales of a subscription.
PAID_NAMES = ("initial_purchase", "renewal", "non_renewing_purchase", "product_change")

# Ledger transaction types that are payments.
PAID_TYPES = ("renewal", "new_subscription", "trial_to_paid", "one_time_purchase")

# Ledger transaction types shown in the activity feed.
FEED_TYPES = ("new_subscription", "trial_to_paid", "one_time_purchase", "renewal", "refund")

# Subscription webhook types kept as ledger rows with their own name.
LIFECYCLE_TYPES = ("billing_issue", "cancellation", "expiration")

# Billing envelope types and the path each one takes.
BILLING_ROUTES = (
    ("invoice.paid", "invoice"),
    ("invoice.payment_succeeded", "invoice"),
    ("charge.succeeded", "charge"),
    ("charge.refunded", "refund"),
)

# Time zone of install cohorts.
COHORT_TZ = "America/New_York"

# Geos of the install-cohort reports; 'all' is every country.
GEOS = ("all", "US", "GB")

# Plans of the start-cohort reports; 'all' is both.
PLANS = ("all", "weekly", "annual")

# Churn buckets: (name, first age in days, last age or None, entry day, maturity day).
CHURN_BUCKETS = (
    ("d0", 0, 0, 0, 1),
    ("d1_7", 1, 7, 1, 8),
    ("d8_30", 8, 30, 8, 31),
    ("d30plus", 31, None, 30, 45),
)

# Refund buckets by age of the first refund, same layout as CHURN_BUCKETS.
REFUND_BUCKETS = (
    ("d1", 1, 1, 1, 2),
    ("d2_7", 2, 7, 2, 8),
    ("d8_30", 8, 30, 8, 31),
    ("d30plus", 31, None, 30, 45),
)

# Start-cohort lookback in days (14 weeks).
COHORT_LOOKBACK_DAYS = 98

# Retention milestones in days.
RETENTION_MILESTONES = (7, 14, 21, 28, 42, 56, 70, 84)

# Return-on-ad-spend milestones in days.
ROAS_MILESTONES = (0, 7, 14, 30, 45, 60, 90)

# Install-cohort window in days.
INSTALL_COHORT_DAYS = 180

# Weekly proceeds estimate: lookback days and the smallest valid sample.
WEEKLY_ESTIMATE_DAYS = 90
WEEKLY_ESTIMATE_MIN_N = 30

# KPI series lags in days and series length.
TRIAL_LAG = 3
FUNNEL_LAG = 0
PAID_LAG = 4
SERIES_DAYS = 7

# Spend restatement window in days; MRR restatement window in days.
SPEND_RELOAD_DAYS = 14
MRR_DAYS = 7

# Activity feed page size.
FEED_SIZE = 60

# Tracked spend countries: ISO code and the report names that map to it (lower case).
TRACKED_COUNTRIES = (
    ("US", ("united states", "us")),
    ("GB", ("united kingdom", "uk", "gb")),
)

# Up to this many rules of a scope are compiled into one expression; more are joined.
COMPILED_RULES = 200

# Up to this many rule keywords (a few MB) are broadcast as a lookup table.
BROADCAST_RULE_KEYS = 100_000


@dataclass(frozen=True)
class Params:
    """Job parameters; defaults reproduce the dashboard's reports."""

    as_of: datetime = AS_OF
    tz: str = COHORT_TZ
    geos: tuple = GEOS
    lookback_days: int = COHORT_LOOKBACK_DAYS
    install_days: int = INSTALL_COHORT_DAYS
    milestones: tuple = field(default=RETENTION_MILESTONES)

    @property
    def today(self) -> date:
        return self.as_of.astimezone(timezone.utc).date()
