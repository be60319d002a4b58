"""Text corpus preparation for LLM training: filtering, deduplication, mixing and output.

Nothing else in the library depends on this package. Unless documented otherwise, operators read
``doc_id`` and ``text``, treat null text as empty, and produce one result per input row.
"""
