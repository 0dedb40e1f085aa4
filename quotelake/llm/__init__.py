"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with a long ``doc_id`` and a string ``text``. Unless documented otherwise:

- words are delimited by ASCII whitespace;
- null text is treated as an empty string, and text of any length is processed in full;
- empty input produces an empty result with the usual schema;
- other columns pass through, but an output column replaces an input column of the same name.

Intermediate tables are written to the session's shared directory, so jobs tolerate executor loss.
"""
