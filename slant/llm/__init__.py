"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a DataFrame in and a DataFrame out;
``jobs`` applies them to the tables of a data folder.
"""
