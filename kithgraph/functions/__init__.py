"""Column expressions for ids, dates and text, composed from built-in Spark functions."""
