"""Entity resolution and similarity matching for customers and products."""
