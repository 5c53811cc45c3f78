"""DataFrame operators: feature steps, record quality, splits, indexing, parsing, models."""
