"""pricelake: a Spark-native lake and analytics library for periodic price surveys.

Raw survey lines (weekly fuel prices by municipality, state and product) are
landed as dated bronze snapshots, conformed into typed rows, modelled as a
star schema with stable hash keys in silver, checked for quality and
summarised into gold marts and reports.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans and Tungsten executes all of the work.
"""

__version__ = "0.1.0"
