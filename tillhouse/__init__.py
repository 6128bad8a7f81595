"""Tillhouse: a retail lakehouse on PySpark, from landing files to marts, checks and models."""

__version__ = "0.1.0"
