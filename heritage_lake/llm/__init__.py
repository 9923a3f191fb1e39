"""Preparation of large text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies the
operators to the tables of a data folder. Nothing else in the library imports this package.
"""
