"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
The ``*_job`` functions apply an operator to the tables of a folder.
"""
