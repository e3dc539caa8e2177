"""Column expressions built from Spark's built-in functions. None of them uses a row-at-a-time Python UDF."""
