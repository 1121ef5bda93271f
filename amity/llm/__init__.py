"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator as functions of DataFrames; ``queries`` applies
the operators to stored tables.  Documents are rows with a ``doc_id`` and a
``text``; operators leave further columns alone.
"""
