"""Batch evaluation of saved searches, and auxiliary search indexes."""
