"""gridledger: five-minute electricity-market dispatch analytics on Spark.

The library lands daily CSV feeds of regional prices and generator dispatch
into bronze tables, cleans and deduplicates them into silver facts partitioned
by dispatch date, keeps a type-2 history of generator attributes, joins each
reading to the attributes valid at its time, and reports price statistics,
generation mix by fuel and the largest generators by energy.

Every transform is a DataFrame -> DataFrame or Column -> Column function built
from Spark's own expressions, so Catalyst plans and codegen runs all of it on
the JVM. Input and output stay at the edges (``sources`` and ``plans``).
"""

__version__ = "0.1.0"
