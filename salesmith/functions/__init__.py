"""Column expressions: native Spark expressions, never Python UDFs."""
