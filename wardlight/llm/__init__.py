"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

* Documents are rows with a ``doc_id`` and a ``text``. Other columns are never read, so their names
  can't cause collisions; operators that return documents pass them through unchanged.
* Null text is treated as an empty string. A null ``doc_id`` is kept and sorts last.
* ``doc_id`` does not have to be unique. Rows are identified by ID and text, and each duplicate row
  gets its own output row.
* Empty input produces an empty result with the usual schema.
"""
