"""Batch jobs.

Every job takes a SparkSession and the input table directory and returns its result as a DataFrame.
Jobs that also write files take `out_dir`, which defaults to a new scratch directory.
"""
