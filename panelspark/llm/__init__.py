"""Preparation of text corpora for training language models.

Each module holds one operation on tables of documents, web pages or
conversations.  Nothing else in the library imports this subpackage.
``jobs`` applies the operations, with production settings, to a data folder.
"""
