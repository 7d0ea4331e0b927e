"""Reusable DataFrame operators: columns, keys, documents, prices, matching, ranking, sentiment."""
