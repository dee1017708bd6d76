"""Readers for XML records, delimited text, column lists, SQL files and Parquet datasets."""
