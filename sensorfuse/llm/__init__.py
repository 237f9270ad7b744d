"""Operators that prepare text, pages and embeddings for language-model training.

Each module holds one operator and works on plain DataFrames. ``jobs`` has one
ready-to-run function per operator over a folder of tables.
"""
