"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and one job
``job(spark, base_dir) -> DataFrame`` that applies it to a whole table.
Nothing else in the library imports this package.
"""
