"""isobar: Spark-native cleaning, validation, enrichment and querying of hourly
weather-station readings.

Every operator takes and returns DataFrames (or Columns) and is built from
Spark's own expressions, so plans stay inside Catalyst and whole-stage codegen
and scale with the cluster rather than the driver.
"""

__version__ = "0.1.0"
