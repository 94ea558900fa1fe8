"""Predefined queries over a data directory. Each takes ``(spark, data_dir)``.

All return a DataFrame. Those that run a job write to a new scratch directory and return its output.
"""
