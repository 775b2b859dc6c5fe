"""Cleanse, reconcile and load user records from CSV files and workbooks with Spark."""

__version__ = "0.1.0"
