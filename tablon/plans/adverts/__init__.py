"""Advert and advertiser jobs: data quality, price history, profiles and entity resolution."""
