"""End-to-end jobs that transform raw tables into results.

Each job takes a Spark session and a source (a directory of Parquet tables, or DataFrames keyed by
table name) and returns a DataFrame. Periods, thresholds and output directories are keyword arguments.
"""
