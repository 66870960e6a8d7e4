"""Building training data from a text corpus: formats, filters, deduplication, packing.

Each module holds one operator on DataFrames and, at its end, the query that applies
it to the landed tables. Nothing else in the library imports this package.
"""
