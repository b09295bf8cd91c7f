"""Corpus preprocessing for language model training.

The operators take a DataFrame with ``doc_id`` and ``text``, or just a text column. All of them
treat null text as empty, process texts in full, and define a word as a sequence of characters other
than ASCII whitespace. See ``README.md`` in this package for a description of each operator.
"""
