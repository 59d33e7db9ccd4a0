"""Market constants used as parameter defaults throughout the library."""

from __future__ import annotations

# Market price cap in $/MWh; an interval priced at or above it counts as capped.
PRICE_CAP = 17500.0

# Length of one dispatch interval in minutes; MW * minutes / 60 gives MWh.
INTERVAL_MINUTES = 5

# Fuels reported together as renewables, and the label they report under.
RENEWABLE_FUELS = ("WIND", "SOLAR_UTILITY", "HYDRO")
RENEWABLES_LABEL = "RENEWABLES"

# Text form of an interval time as the feeds deliver it.
INTERVAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Start of every version seeded from the first register copy, and the end of an
# open version (never null).
HISTORY_SEED_START = "2024-01-01 00:00:00"
OPEN_END = "9999-12-31 00:00:00"

# Mailbox selection: the market's sender address and its daily regional file.
MARKET_SENDER = "dispatch-reports@marketops.example"
REGION_FILE_NAME = "raw_dispatch_intervals.csv"
# Landing files made from messages begin with this, the time of receipt in microseconds, and a message hash.
MAIL_PREFIX = "mail-"
DISPATCH_FILE_NAME = "raw_unit_dispatch.csv"

# Landing prefixes of the two feeds, relative to the landing root.
REGION_LANDING_PREFIX = "raw/market/region_demand"
DISPATCH_LANDING_PREFIX = "raw/market/unit_dispatch"
