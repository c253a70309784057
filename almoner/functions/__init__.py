"""Column expressions for legacy values, built from native Spark functions without Python UDFs."""
