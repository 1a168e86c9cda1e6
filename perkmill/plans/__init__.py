"""Batch jobs and reports, one package per domain.

In each package, jobs take DataFrames and output targets. `queries` runs them on a data directory,
and `sql` provides equivalent reference queries for the tests to compare against.
"""
