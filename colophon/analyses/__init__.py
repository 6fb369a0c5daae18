"""Analytical queries over the bibliography corpus. Each query returns a DataFrame."""
