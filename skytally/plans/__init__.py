"""Batch jobs and reports, implemented as functions over DataFrames and a data lake."""
