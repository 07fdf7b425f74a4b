"""Batch jobs that chain operators and write the results to a caller-specified directory.

Every job is idempotent: rerunning it, even after an interruption, writes the same result.
"""
