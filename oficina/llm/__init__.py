"""Operators that prepare documents for training language models.

Each module holds one operator with its own general interface and one function of
``(spark, tables_dir)`` that applies it to a whole table with production parameters.
"""
