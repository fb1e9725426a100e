"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take documents with an integer `doc_id` and a string `text`.
Null text is treated as empty. Other columns are ignored regardless of name: scoring operators drop
them, while operators that filter or rewrite documents pass them through.

Each document is processed in full, so a task needs memory proportional to its longest text.
This package must be installed on the executors.
Intermediate results are written as Parquet to `spark.checkpoint.dir` and survive executor loss.
"""
