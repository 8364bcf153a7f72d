"""Sensor time-series analytics on Spark: clean, regularise, featurise and model per-subject readings."""

__version__ = "0.1.0"
