"""Operators that prepare text corpora for language-model training.

Each module holds one operator with an interface of its own; ``queries`` applies them
to a folder of parquet tables.
"""
