"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``corpus`` applies them to the
``documents``, ``pages`` and ``conversations`` tables of a folder.
"""
