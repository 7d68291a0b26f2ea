"""Column -> Column cleaners. All are built-in Spark expressions."""
