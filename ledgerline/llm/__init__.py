"""Preparation of text corpora for language-model training.

Operators for cleaning, de-duplicating, scoring, mixing and tokenising a table of
documents, and for searching embeddings. Every operator takes and returns
DataFrames; ``queries`` holds one runnable function ``(spark, folder)`` for each.
"""
