"""Recruitment analytics on Spark: transform profiles into candidates, applications and live metrics."""

__version__ = "0.1.0"
