"""Maintenance jobs that rewrite stored tables. Each is safe to rerun after a failure."""
