"""Operators that turn raw text into training data for language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out); ``jobs`` applies them to the tables of a folder.
"""
