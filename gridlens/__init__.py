"""gridlens: analytics of hourly electricity-grid readings on Spark.

Cleans raw merged readings of carbon intensity and carbon-free share,
answers yearly, monthly and hour-of-day questions, ranks months, summarises
quantiles, clusters countries, checks data quality, reshapes results for
dashboards and key-value stores, and keeps results current from streams.
"""

__version__ = "0.1.0"
