"""City weather analytics on Apache Spark: from landed API responses to marts and forecasts."""

__version__ = "0.1.0"
