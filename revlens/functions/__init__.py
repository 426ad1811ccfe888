"""Column expressions shared by the operators."""

from revlens.functions.exprs import (
    date_lit,
    first_nonempty,
    local_date,
    nonempty,
    pct,
    round_money,
    ts_lit,
    utc_date,
)

__all__ = [
    "date_lit",
    "first_nonempty",
    "local_date",
    "nonempty",
    "pct",
    "round_money",
    "ts_lit",
    "utc_date",
]
