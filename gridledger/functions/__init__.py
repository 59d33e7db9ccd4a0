"""Column -> Column building blocks: time parsing, measures, categories and flags."""

from gridledger.functions.categories import fuel_category, price_flags
from gridledger.functions.measures import (
    capacity_factor_pct,
    energy_mwh,
    max_possible_mwh,
    nan_to_null,
    round_half_up,
    share_pct,
)
from gridledger.functions.time import dispatch_date, parse_interval_time, utc_date

__all__ = [
    "capacity_factor_pct",
    "dispatch_date",
    "energy_mwh",
    "fuel_category",
    "max_possible_mwh",
    "nan_to_null",
    "parse_interval_time",
    "price_flags",
    "round_half_up",
    "share_pct",
    "utc_date",
]
