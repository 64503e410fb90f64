"""Preparation of text for language-model training.

Each module holds one operator over a ``documents``-like table (``doc_id``,
``text``, further columns) or a ``pages`` table.  Operators take DataFrames and
keep general results; ``jobs`` holds the runnable queries over a data folder.
"""
