"""furrow: farm-sensor warehouse jobs on Spark.

Cleans farm surveys and crop samples, builds a star schema from them, flattens weather
forecasts, enriches sensor readings with evapotranspiration and anomaly flags (in batch or
with Structured Streaming), and serves analytical views, dashboard datasets and data checks.
Every job is a DataFrame plan; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
