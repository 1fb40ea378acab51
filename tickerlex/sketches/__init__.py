"""Approximate statistics from bounded-size sketches, for when an exact index is not required."""
