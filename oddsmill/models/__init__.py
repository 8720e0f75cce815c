"""Ratings, forecasts and market types learned from prices, volumes and results."""
