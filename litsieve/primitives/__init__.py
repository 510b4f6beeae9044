"""Domain-independent distributed primitives.

Task, broadcast and collected result sizes stay bounded as the data grows, even with heavily
skewed keys.
"""
