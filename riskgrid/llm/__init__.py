"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents (quality scores,
near-duplicate groups, token packing and so on) as functions from DataFrame to
DataFrame. ``queries`` applies them to the tables of a folder.
"""
