"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Operators take DataFrames. A documents table has an integer ``doc_id`` column and a ``text`` column. In this package,
a *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.

Nothing else in the library imports this package.
"""
