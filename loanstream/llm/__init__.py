"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns, and document
any other columns they require. Null text is treated as empty, and invalid UTF-8 bytes are decoded
as replacement characters. A *word* is a sequence of characters other than ASCII whitespace.

Operators that add columns overwrite input columns with the same names and preserve the rest.
Operators that filter rows preserve the input schema.
"""
