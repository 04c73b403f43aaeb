"""Operators that prepare documents and pages as language-model training data.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a data folder.  Nothing outside this package imports it.
"""
