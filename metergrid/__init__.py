"""metergrid: sensor and meter time-series analytics on Spark.

Raw meter readings become ten-minute day profiles, a replicated sensor-day
store, wide CSV extracts, next-day labels, forecasts and day-shape clusters.
Every job is a chain of DataFrame operators over all sensors at once; only
model-sized results (ranges, centres, weights, trees) reach the driver.
"""

__version__ = "0.1.0"
