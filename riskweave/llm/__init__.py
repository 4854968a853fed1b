"""Preparing text, web pages and embeddings for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a data folder. Nothing outside this package imports it.
"""
