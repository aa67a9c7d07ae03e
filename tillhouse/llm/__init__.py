"""LLM training data preparation: text extraction, filtering, deduplication and mixing.

Operators take documents as rows of `doc_id` and `text`, and follow these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Reports return one row per input row, including duplicates, so empty input gives empty output.
- IDs may be duplicated or null. Where order matters, null IDs sort last.
- Reports ignore extra columns and filters pass them through unchanged, regardless of their names.

Nothing else in the library depends on this package.
"""
