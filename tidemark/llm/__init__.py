"""Preparation of text corpora for language-model training.

Every module holds one operator with a general interface; ``queries`` applies
each operator to the tables of a corpus folder.
"""
