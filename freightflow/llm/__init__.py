"""Preparing text corpora for language-model training.

Each module holds one operator over tables of documents, conversations or
embeddings.  ``jobs`` applies them to the tables of a data folder.
"""
