"""Column expressions for calendar values, catalog features and error metrics."""
