"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface, and a thin query
function of ``(spark, source)`` that applies it to the tables in a folder.
"""
