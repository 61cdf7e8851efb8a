"""Text corpus preparation for language model training: filter, deduplicate, score, tokenize and pack.

Each operator is a module of DataFrame functions, and ``jobs`` applies them to stored tables.
Nothing else in the library depends on this package.

All operators handle edge cases the same way. Null text is treated as an empty string. Every input row
produces its own output, even if it is a duplicate or its ``doc_id`` is null or not unique. An empty
table produces an empty result with the usual schema. Extra columns, whatever their names, never affect
a result, and functions that return documents pass them through.
"""
