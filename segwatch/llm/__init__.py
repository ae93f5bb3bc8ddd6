"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and a
thin job ``(spark, tables_folder) -> DataFrame`` that applies it to the
``documents`` table (doc_id, text, lang, source, n_chars).
"""
