"""Hourly taxi demand per zone on Spark: aggregation, feature engineering, forecasting and error analysis."""

__version__ = "0.1.0"
