"""Analysis of customer reviews of establishments."""
