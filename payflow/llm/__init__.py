"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all follow these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Each input row produces one output row, including duplicates. Empty input produces empty output.
- A null ``doc_id`` sorts last. Rows with the same ID are tied, so none precedes another.
- Other columns pass through regardless of name, unless an output column of that name replaces them.
- Character-level operators decode invalid UTF-8 as U+FFFD.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its
own tasks. Most operators read their input more than once, so the input must be deterministic.
"""
