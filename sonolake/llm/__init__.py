"""Operators that prepare text corpora for training language models.

The text operators take a DataFrame with ``doc_id`` and ``text`` and return the input rows with result columns
added. Other columns pass through unless a result column of the same name overwrites them. A word is a sequence of
characters other than ASCII whitespace. ``queries`` applies each operator to a directory of tables.

Nothing else in the library imports this package.
"""
