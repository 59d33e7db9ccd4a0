"""Declared schemas of the bronze, silver and gold tables.

Bronze keeps the interval time as text, exactly as landed; silver types it.
Column order is the feeds' header order, which the CSV readers check.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, L = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns of the daily regional price file, in header order.
REGION_DEMAND_CSV = _struct(
    ("interval_datetime", S), ("region_id", S), ("rrp", D),
    ("total_demand_mw", D), ("scheduled_generation_mw", D),
)

# Columns of the daily unit dispatch file, in header order.
UNIT_DISPATCH_CSV = _struct(
    ("interval_datetime", S), ("duid", S), ("region_id", S),
    ("dispatch_mw", D), ("availability_mw", D), ("fuel_type", S),
)

# Columns of the generator register file, in header order.
GENERATOR_REGISTER_CSV = _struct(
    ("duid", S), ("station_name", S), ("fuel_type", S), ("region_id", S),
    ("registered_capacity_mw", D), ("owner", S),
)

# Daily register copies kept side by side, by the date of the copy.
REGISTER_COPIES = T.StructType([*GENERATOR_REGISTER_CSV.fields, T.StructField("snapshot_date", DT)])

LINEAGE = _struct(("ingestion_date", DT), ("source_file_name", S), ("ingested_at", TS))

REGION_DEMAND_BRONZE = T.StructType(REGION_DEMAND_CSV.fields + LINEAGE.fields)
UNIT_DISPATCH_BRONZE = T.StructType(UNIT_DISPATCH_CSV.fields + LINEAGE.fields)

# Landing lines that do not fit their feed's declared columns.
QUARANTINE = _struct(
    ("source_file_name", S), ("interval_datetime", S), ("series_id", S), ("reason", S),
    ("bad_fields", S), ("line", S), ("ingested_at", TS), ("ingestion_date", DT),
)

REGION_DEMAND_SILVER = _struct(
    ("interval_datetime", TS), ("dispatch_date", DT), ("region_id", S), ("rrp", D),
    ("total_demand_mw", D), ("scheduled_generation_mw", D),
)
UNIT_DISPATCH_SILVER = _struct(
    ("interval_datetime", TS), ("dispatch_date", DT), ("region_id", S), ("duid", S),
    ("dispatch_mw", D), ("availability_mw", D), ("fuel_type", S),
)
GENERATOR_HISTORY = _struct(
    ("duid", S), ("station_name", S), ("region_id", S), ("fuel_type", S), ("owner", S),
    ("registered_capacity_mw", D), ("effective_from", TS), ("effective_to", TS),
)
ENRICHED_DISPATCH = _struct(
    ("interval_datetime", TS), ("dispatch_date", DT), ("region_id", S), ("duid", S),
    ("dispatch_mw", D), ("availability_mw", D), ("station_name", S), ("fuel_type", S),
    ("owner", S), ("registered_capacity_mw", D),
)
REGION_PRICE_SUMMARY = _struct(
    ("region_id", S), ("avg_rrp", D), ("min_rrp", D), ("max_rrp", D),
    ("count_intervals_at_price_cap", L), ("count_intervals_negative_price", L),
)
GENERATION_MIX = _struct(
    ("region_id", S), ("fuel_type_category", S), ("percentage_of_total_regional_dispatch", D),
)
TOP_GENERATORS = _struct(
    ("station", S), ("owner", S), ("fuel_type", S), ("region", S),
    ("total_dispatch_mwh", D), ("capacity_factor_pct", D),
)

# Attributes a register copy carries and the history tracks for change.
TRACKED_ATTRIBUTES = ("station_name", "region_id", "fuel_type", "owner", "registered_capacity_mw")

# Silver column lists, used to project a table back to its declared shape.
REGION_DEMAND_SILVER_COLUMNS = tuple(REGION_DEMAND_SILVER.fieldNames())
UNIT_DISPATCH_SILVER_COLUMNS = tuple(UNIT_DISPATCH_SILVER.fieldNames())
ENRICHED_COLUMNS = tuple(ENRICHED_DISPATCH.fieldNames())
HISTORY_COLUMNS = tuple(GENERATOR_HISTORY.fieldNames())


def all_text(schema: T.StructType) -> T.StructType:
    """The same column names, every one typed as text (for header checks)."""
    return _struct(*[(f.name, S) for f in schema.fields])
