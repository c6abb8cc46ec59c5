"""Column expressions shared across jobs. All use Spark built-in functions rather than Python UDFs."""
