"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or
conversations; ``jobs`` applies them to a folder of Parquet tables. Nothing
else in the library depends on this package.
"""
