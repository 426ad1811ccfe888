"""Small column builders.

Dates are computed from the raw microsecond value of a timestamp, so results do
not depend on the session time zone. Money stays decimal until the last step and
is rounded half up, as the dashboard rounds it.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

MONEY = "decimal(18,6)"
CENTS = "decimal(18,2)"


def ts_lit(value: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: date) -> Column:
    return F.lit(value)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of a timestamp in the named time zone."""
    return utc_date(F.from_utc_timestamp(ts, tz))


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp with the fraction dropped."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000))


def nonempty(c: Column) -> Column:
    """NULL for NULL or the empty string, else the value."""
    return F.when(c != F.lit(""), c)


def first_nonempty(*cols: Column) -> Column:
    """First argument that is neither NULL nor empty; NULL when none is."""
    return F.coalesce(*[nonempty(c) for c in cols])


def or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def is_true(c: Column) -> Column:
    """NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def round_money(c: Column, scale: int = 2) -> Column:
    """Round half up to `scale` places and fix the decimal type."""
    return F.round(c.cast("decimal(38,6)"), scale).cast(f"decimal(18,{scale})")


def pct(num: Column, den: Column, scale: int | None = 1, zero: float | None = None) -> Column:
    """100 * num / den as a double, computed in decimal.

    With `scale`, rounds half up to that many places. On a zero denominator
    gives `zero` (NULL by default).
    """
    # These precisions give the quotient 16 places, so it is rounded only once.
    n = num.cast("decimal(18,6)")
    d = den.cast("decimal(18,6)")
    ratio = F.lit(100).cast("decimal(3,0)") * n / d
    if scale is not None:
        ratio = F.round(ratio, scale)
    value = ratio.cast("double")
    fallback = F.lit(None).cast("double") if zero is None else F.lit(float(zero))
    return F.when(d.isNull() | (d == 0), fallback).otherwise(value)


def raw_pct(num: Column, den: Column) -> Column:
    """Unrounded percentage as a double, NULL on a zero denominator."""
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))


def json_str(doc: Column, key: str) -> Column:
    """String value of a top-level JSON key, empty when absent or not JSON."""
    return F.coalesce(F.get_json_object(doc, f"$.{key}"), F.lit(""))


def json_number(doc: Column, key: str) -> Column:
    """Numeric value of a top-level JSON key (numeric text counts), 0 otherwise."""
    raw = F.get_json_object(doc, f"$.{key}")
    plain = raw.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return F.coalesce(F.when(plain, raw.try_cast("double")), F.lit(0.0))
