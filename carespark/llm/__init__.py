"""Operators that prepare text collections for language-model training.

Each module holds one operator on DataFrames and one function
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
