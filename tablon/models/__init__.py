"""Spark ML jobs that train models on adverts and reviews."""
