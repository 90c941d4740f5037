"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with at least ``doc_id`` and ``text``, and returns it with columns added.
The following rules apply to all of them, and each operator's docstring describes how they affect its results:

- Null text is treated as empty, and text is never truncated.
- Rows with a null id are treated as one document, which ranks after any document with an id when breaking ties.
- Rows with the same id and text get the same result.
- An added column replaces an input column of the same name; all other columns pass through.
- An empty input produces an empty result with the usual schema.
"""
