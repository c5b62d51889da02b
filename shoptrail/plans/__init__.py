"""Batch jobs and reports, organized by subject area.

Each module exposes parameterized DataFrame transformations, along with named queries that take
``(spark, data_dir)`` and apply those transformations to a shop's data directory.
"""
