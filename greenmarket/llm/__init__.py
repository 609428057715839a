"""Preparation of text corpora for language-model training.

Each module holds one operation on tables of documents, conversations or
vectors; ``jobs`` applies them to the tables of one folder.
"""
