"""contrail: passenger and flight-leg analytics on Spark DataFrames.

Every report is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own aggregates, joins and window functions, so Catalyst plans it,
pushes filters and column selections into the scan and spreads the work
over the cluster.  Input and output are fixed-schema tables (Parquet or CSV).
"""

__version__ = "0.1.0"
