"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package.  Every module holds one
operator and its ``run_<name>(spark, root)`` job over the tables under ``root``.
"""
