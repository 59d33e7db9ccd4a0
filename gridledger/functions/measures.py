"""Energy, capacity factor, rounding and share expressions.

Sums, energies, shares and capacity factors are computed in exact decimal
arithmetic and rounded half up once, at the end. Floating-point sums depend on
the order rows are added in, which differs between plans and runs, and a
result on an exact rounding tie (a sum of -831.18 MW is -69.265 MWh) would
otherwise round either way. Doubles go in and come out; NaN and infinite
inputs count as missing in the exact sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.config import INTERVAL_MINUTES

# Exact working type: 26 integer and 12 fractional digits.
EXACT = T.DecimalType(38, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double (or decimal) as an exact decimal; NaN and infinity become null."""
    return _col(c).try_cast(EXACT)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of the finite values, null when there are none."""
    return F.sum(exact(c))


def exact_avg(c: Column | str) -> Column:
    """Aggregate: exact mean of the finite values, null when there are none."""
    return F.avg(exact(c))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Half-up rounding (``round``, not the banker's ``bround``), as a double."""
    return F.round(_col(c), places).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so it is ignored by averages, extremes and threshold counts."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def _per_hour(minutes: int) -> Column:
    return F.lit(60 // minutes) if 60 % minutes == 0 else F.lit(60.0 / minutes).cast(EXACT)


def energy_mwh(mw: Column | str, minutes: int = INTERVAL_MINUTES, places: int | None = 2) -> Column:
    """Power held for ``minutes`` as energy, MW * minutes / 60, rounded unless ``places`` is None.

    ``mw`` may be a reading or an exact sum of readings.
    """
    energy = exact(mw) / _per_hour(minutes)
    return energy.cast("double") if places is None else round_half_up(energy, places)


def max_possible_mwh(capacity: Column | str, intervals: Column | str,
                     minutes: int = INTERVAL_MINUTES) -> Column:
    """Energy at full registered capacity over the observed intervals, unrounded (double)."""
    return _col(capacity) * _col(intervals) * F.lit(minutes / 60.0)


def percent(part: Column, total: Column, places: int = 2) -> Column:
    """100 * part / total of exact decimals, rounded half up once; null when the total is zero.

    A decimal quotient is itself rounded, so the answer is found by whole-number division.
    """
    narrow = T.DecimalType(30, 9)
    p, t = part.try_cast(narrow), F.nullif(total.try_cast(narrow), F.lit(0).cast(narrow))
    units = F.call_function("div", F.abs(p) * F.lit(200 * 10**places) + F.abs(t), F.abs(t) * F.lit(2))
    return F.when((p < 0) != (t < 0), -units).otherwise(units).cast("double") / F.lit(float(10**places))


def capacity_factor_pct(mwh: Column | str, capacity: Column | str, intervals: Column | str,
                        minutes: int = INTERVAL_MINUTES, places: int = 2) -> Column:
    """100 * energy / (capacity * intervals * minutes / 60), rounded; null unless that
    possible energy is positive. Not clamped to 100: dispatch above capacity shows."""
    possible = _col(capacity).try_cast(T.DecimalType(18, 6)) * _col(intervals).cast(T.DecimalType(12, 0)) * F.lit(minutes)
    return F.when(possible > 0, percent(_col(mwh).try_cast(T.DecimalType(28, 9)) * F.lit(60), possible, places))


def share_pct(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """100 * part / total, rounded; null when either is null or the total is zero."""
    return percent(exact(part), exact(total), places)
