"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Annotating operators preserve
its other columns, overwriting any whose name matches an output column. Words are delimited by ASCII
whitespace: space, tab, line feed, vertical tab, form feed and carriage return.

Spark handles partitioning, shuffles and joins; NumPy and Arrow process bounded slices within a task.
Reused results are materialized under `spark.checkpoint.dir` so that they survive executor loss.
"""
