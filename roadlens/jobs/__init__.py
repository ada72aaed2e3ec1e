"""Runnable jobs: each function takes a SparkSession and the folder holding the
crash lake tables, reads what it needs and returns a DataFrame."""
