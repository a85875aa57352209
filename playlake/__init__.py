"""Listening analytics for a music service on Spark: from raw topics to a data lake, a star schema and reports."""

__version__ = "0.1.0"
