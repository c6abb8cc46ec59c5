"""Change data capture (CDC) for orders and customers: merges, incremental report refreshes and history."""
