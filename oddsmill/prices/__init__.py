"""Time-series analysis of the stored odds, per runner and per market."""
