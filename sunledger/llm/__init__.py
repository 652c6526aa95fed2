"""Operators that prepare text corpora for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, or of web pages with
``page_id``, ``url`` and ``html``. Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Each input row produces one output row, even if its id is null or duplicated. Identical rows count as duplicates.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Reporting operators drop them, and filters pass them through.
"""
