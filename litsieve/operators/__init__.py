"""Literature review steps, implemented as DataFrame transformations.

Operators on works accept the nested, flat and wide layouts. Unless documented otherwise, they
compare text by exact match and preserve duplicate rows.
"""
