"""Operators for preparing large text corpora for language-model training.

Each module holds one operator with a general function over DataFrames, and a thin query that
applies it to the tables under a base folder.  Nothing else in the library imports this
subpackage.
"""
