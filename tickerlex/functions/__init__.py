"""Text and timestamp column expressions that use only Spark's built-in functions."""
