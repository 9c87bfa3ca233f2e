"""Transformations and reports on postings, as functions from DataFrames to DataFrames."""
