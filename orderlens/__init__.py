"""Order analytics on PySpark: cleansing, a star schema, KPIs, segments, forecasts and delay risk."""

__version__ = "0.1.0"
