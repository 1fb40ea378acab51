"""Data quality audits for feeds, cleaning, word lists and segmentation methods."""
