"""Preparation of text for training language models.

Each module holds one operator over documents, pages, conversations or vectors. Nothing
outside this subpackage imports it.
"""
