"""Market-level supply, demand and price analysis."""
