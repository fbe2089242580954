"""Operators that turn a raw document corpus into training data for language models.

One module per operator; each takes and returns DataFrames and documents what it does
with nulls, empty texts and repeated rows. :mod:`headway.llm.queries` applies them to the
tables of a folder. Nothing else in the library imports this package.
"""
