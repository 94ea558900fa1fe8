"""Text corpus preparation for LLM training. The rest of the library does not depend on it.

*Documents* are DataFrames with an integer ``doc_id`` and a ``text`` column. In all operators:

- null text is treated as empty, and texts are never truncated;
- a null ``doc_id`` sorts last, and rows with the same id are distinguished by text;
- extra columns are ignored regardless of name. An operator that adds columns to its input
  overwrites existing columns of the same name;
- empty input produces an empty result with the usual schema.
"""
