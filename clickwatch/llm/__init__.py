"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and
a ready-made job of ``(spark, data_dir)`` that runs it over the documents.
"""
