"""Column expressions: each function returns a Spark ``Column`` built only from built-ins."""
