"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a general function over DataFrames and a thin
job of ``(spark, source_folder)`` that applies it to a whole table.
"""
