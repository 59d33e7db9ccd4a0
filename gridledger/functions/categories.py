"""Fuel categories and price flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.config import PRICE_CAP, RENEWABLE_FUELS, RENEWABLES_LABEL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fuel_category(fuel: Column | str, grouped: Sequence[str] = RENEWABLE_FUELS,
                  label: str = RENEWABLES_LABEL) -> Column:
    """``label`` for an exact match in ``grouped``; any other value, null included, passes through.

    The match is case- and space-sensitive, as the report defines it: ``Wind``
    and ``wind `` stay categories of their own.
    """
    f = _col(fuel)
    return F.when(f.isin(*grouped), F.lit(label)).otherwise(f)


def price_flags(df: DataFrame, price: str = "rrp", cap: float = PRICE_CAP) -> DataFrame:
    """Adds ``at_price_cap`` (price >= cap) and ``negative_price`` (price < 0) as 1/0 ints.

    A null or NaN price gives 0 for both.
    """
    p = F.nanvl(F.col(price), F.lit(None).cast("double"))
    return df.withColumns({
        "at_price_cap": F.when(p >= F.lit(cap), 1).otherwise(0),
        "negative_price": F.when(p < 0, 1).otherwise(0),
    })
