"""Word count and inverted index pipelines, and the input corpus shared by all queries."""
