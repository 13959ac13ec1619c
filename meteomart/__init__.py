"""Collect hourly temperature, rain and wind data and publish it as a star schema using Spark."""

__version__ = "0.1.0"
