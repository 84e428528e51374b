"""Preparation of text corpora for language-model training.

Every module holds one operator that takes a DataFrame of documents (or web
pages) and a function of ``(spark, data_dir)`` that applies it to the table of
that name. Operators select the columns they need by name, so extra columns
never clash with theirs.
"""
