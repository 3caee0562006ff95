"""Operators for preparing language-model training data: duplicates, packing, secrets, tokens, vectors.

Each module holds one operator with a general interface over DataFrames, and the job that applies
it to the tables of a warehouse folder.
"""
