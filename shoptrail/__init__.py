"""Clickstream analytics for web shops on PySpark: CSV exports to topic to lake to reports."""

__version__ = "0.1.0"
