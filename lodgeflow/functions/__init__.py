"""Column expressions: plain functions returning a Spark `Column`."""
