"""Batch jobs over the stored tables.

Each module defines its analysis as a DataFrame transformation, along with a job that runs the
analysis on a data directory.
"""
