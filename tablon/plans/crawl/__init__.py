"""Crawl planning and auditing jobs: pagination, failures and health."""
