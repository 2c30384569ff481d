"""Preparation of text and embedding tables for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of corpus tables.  Nothing outside this package imports it.
"""
