"""Operators that prepare text corpora for language-model training.

Each module holds one operator, which takes a DataFrame and returns one; the
module ``queries`` applies them to a folder of corpus tables.
"""
