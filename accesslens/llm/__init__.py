"""Preparation of text corpora for language-model training.

Every module holds one operation over a DataFrame of documents, pages or chat
turns; ``queries`` applies them to the tables of a warehouse folder.
"""
