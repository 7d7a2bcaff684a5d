"""Demand forecasting and replenishment planning for spare parts, on Apache Spark."""

__version__ = "0.1.0"
