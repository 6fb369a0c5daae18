"""Column expressions for cleaning and parsing paper fields."""
