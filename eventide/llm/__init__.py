"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries`` holds the ready-made
reports over the corpus tables.
"""
