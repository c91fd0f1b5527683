"""Batch jobs that chain operators and write to a warehouse: loads, retries and report publishing."""
