"""Column functions built from native Spark expressions. Each accepts a Column or a column name."""
