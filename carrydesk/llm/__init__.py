"""Operators that turn a table of documents into training data for a language model.

Every operator takes a DataFrame with the columns `doc_id` (an integer) and `text`. Unless its
docstring says otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD;
- each text is processed whole, so task memory scales only with the longest text;
- every row is a separate document, even if it is a duplicate or its `doc_id` is null;
- empty input produces an empty result with the usual schema;
- an operator that adds columns overwrites those of the same name and preserves all others.
"""
