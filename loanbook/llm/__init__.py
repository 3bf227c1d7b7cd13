"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package.  Every operator takes and
returns DataFrames; functions that end a module and take ``(spark,
tables_dir)`` apply its operator to the whole tables of a folder.
"""
