"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` and a ``text``; :mod:`tallyhouse.llm.corpus` says
how odd rows are read. Nothing else in the library depends on this package.
"""
