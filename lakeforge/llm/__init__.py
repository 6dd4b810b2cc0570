"""Preparation of training text on Spark: filtering, de-duplication, archiving,
tokenization and packing of documents, web pages and embeddings.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a folder. Nothing outside this package imports it.
"""
