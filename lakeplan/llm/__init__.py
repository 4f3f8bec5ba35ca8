"""Operators for preparing language-model training data.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and one query of ``(spark, folder)`` that applies it to a whole
table.  Nothing else in the library imports this package.
"""
