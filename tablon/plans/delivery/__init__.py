"""Advert document validation and batch delivery."""
