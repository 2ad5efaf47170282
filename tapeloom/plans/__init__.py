"""Batch jobs that read stored tables and write the next layer."""
