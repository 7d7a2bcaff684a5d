"""Batch jobs that validate input, run operators, and write results and reports."""
