"""Text preprocessing for LLM training: filtering, deduplication, redaction and tokenization.

Document operators read the columns ``doc_id`` (long) and ``text`` (string). Nothing else in the
library depends on this package.
"""
