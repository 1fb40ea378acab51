"""Machine learning models for topics, tone, word boundaries, sectors, themes and synonyms."""
