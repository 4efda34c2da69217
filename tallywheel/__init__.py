"""Hourly demand preparation, auditing, modelling and scoring on Apache Spark."""

__version__ = "0.1.0"
