"""Maintenance analytics for a haulage fleet, on Apache Spark."""

__version__ = "0.1.0"
