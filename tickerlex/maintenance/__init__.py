"""Incremental maintenance of stored counts and indexes, without a full rebuild."""
