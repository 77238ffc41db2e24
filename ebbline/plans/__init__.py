"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write tables also take `out_dir`, which defaults to a scratch directory.
"""
