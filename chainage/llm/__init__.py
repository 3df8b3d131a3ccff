"""Prepare text corpora for language-model training: filtering, deduplication, tokenization, packing and search.

Documents are a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only the columns
they specify, so other columns may have any name. See ``README.md`` in this package for a usage guide.
"""
