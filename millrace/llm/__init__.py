"""Text corpus preparation for language model training: filter, deduplicate, mix, tokenize and store.

Nothing else in the library imports this package. Its operators share these conventions:

- A corpus has the columns ``doc_id`` (an integer), ``text``, ``lang`` and ``source``. Each operator
  requires only the columns it references, and null text is treated as an empty string.
- Operators that add columns pass all other columns through. An input column with the same name as
  an added column is overwritten; no other column names are reserved.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the session's shared checkpoint directory to survive executor loss.
"""
