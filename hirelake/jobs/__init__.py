"""Batch jobs that maintain persisted tables. Each is safe to retry after a failure."""
