"""Operators that prepare text for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to
the corpus tables of a folder.  Nothing else in the library depends on this package.
"""
