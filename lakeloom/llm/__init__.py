"""Text corpus preprocessing for model training: deduplication, filtering, archiving and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* Each input row produces one output row, so an empty input produces an empty result.
* Other columns pass through unchanged, except that an output column overwrites an input column of the same name.
* Null text is treated as an empty string, and text is never truncated.
* A null ``doc_id`` stays null. Rows with duplicate or null ids are distinguished by their text. Rows with the same
  id and text get the same result.
"""
