"""Preparation of training text: de-duplication, filtering, mixing, encoding and scoring.

Every operator takes a DataFrame and column names and returns a DataFrame.
Nothing else in the library depends on this subpackage.
"""
