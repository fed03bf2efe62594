"""Preparation of text corpora for training language models.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to the stored tables.
"""
