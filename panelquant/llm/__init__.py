"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame and the names of the columns it reads, and
keeps its own result columns, so extra columns of the input never clash with
them.  The functions that take ``(spark, root)`` run an operator over the
whole ``documents`` or ``pages`` table in folder ``root``.
"""
