"""Batch jobs that read files or tables and publish files or tables."""
