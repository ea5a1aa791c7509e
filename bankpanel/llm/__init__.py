"""Preparation of language-model training data: cleaning, deduplication, scoring, search and packing.

Nothing else in the library imports this subpackage.  Every operator takes DataFrames
and returns one; ``queries`` applies each of them to a folder of tables.
"""
