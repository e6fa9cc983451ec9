"""Analytical queries over the feeds and master tables. Each takes DataFrames and returns a DataFrame."""
