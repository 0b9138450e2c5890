"""Idempotent sinks that can be rerun without duplicating rows or deleting existing data."""
