"""Batch jobs that write tables. Each takes its destination as an argument."""
