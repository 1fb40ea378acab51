"""Reports on segmented headlines: keywords, trends, term co-occurrence and related stocks."""
