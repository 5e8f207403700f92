"""Column expressions. Each business rule is defined once here, using only Spark built-in functions."""
