"""Batch jobs that validate and write tables."""
