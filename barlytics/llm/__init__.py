"""Text corpus preparation for language-model training: filter, deduplicate, sanitise and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
process the full text and treat null as empty. Other columns never affect the result, regardless of
their names. No other part of the library imports this package.
"""
