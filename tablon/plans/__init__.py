"""Batch jobs, organized by domain.

Each module defines its DataFrame transformations first, followed by its jobs. A job takes
``(spark, data_dir)``, reads the input tables and applies a transformation. Jobs that accept ``output``
also write their results to that directory.
"""
