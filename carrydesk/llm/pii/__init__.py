"""PII detection and redaction using strict patterns and tree-based candidate classification."""
