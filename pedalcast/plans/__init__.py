"""Queries and jobs over the service's tables, each a function of (spark, folder) or of paths."""
