"""Sales, product, customer and market basket analytics on the cleaned data."""
