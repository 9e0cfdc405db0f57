"""Batch jobs that take DataFrames and an ``Output``, write tables and report metrics.

Every job validates its parameters and input columns up front, and can be rerun on the same output
after an interruption.
"""
