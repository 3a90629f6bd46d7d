"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Operators take DataFrames with ``doc_id`` and ``text``. Those that add columns pass existing columns through,
overwriting a column only if it has the same name as an output column.
"""
