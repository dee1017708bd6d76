"""Operators that turn raw pages, documents and chats into training data for language models.

Nothing else in the library imports this package. Operators that add columns overwrite input
columns with the same names. Operators that return a new table read only the columns they specify.
"""
