"""wattline: household power and weather feature engineering on Apache Spark.

The library turns raw per-appliance meter samples and hourly weather
observations into hourly, gap-filled feature tables for any number of homes,
and provides the audits, analytics and streaming jobs around that build.
Every operator is a ``DataFrame -> DataFrame`` function made of Spark's own
expressions, so Catalyst prunes, pushes down and plans the whole chain.
"""

__version__ = "0.1.0"
