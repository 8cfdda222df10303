"""Operators that turn a text corpus into training data for language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column, and ignore any other column. Operators that
filter documents return all columns unchanged. Null text is treated as an empty string.
"""
