"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

The operators take a DataFrame of documents with at least ``doc_id`` and ``text``. They read only their documented
columns, so additional columns can have any name. Null text is treated as an empty string.
"""
