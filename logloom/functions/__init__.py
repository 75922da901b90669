"""Column-to-column expressions composed of Spark built-in functions."""
