"""Domain-independent DataFrame operations: joins, ranking, graph algorithms and fuzzy matching.

All of them are designed for skewed data, where a single key may account for a third of the rows.
"""
