"""Valuation of properties, vehicles and goods from comparable adverts."""
