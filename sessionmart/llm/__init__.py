"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- `with_...` operators preserve all input rows and columns and add their own columns. An input column with the same name
  as an output column is overwritten; no other column names are reserved.
- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows get identical results, and an empty input returns an empty DataFrame with the usual output schema.
- Models are fitted on a sample with a configurable maximum size, then applied to all rows.
- Intermediate tables are written to `spark.checkpoint.dir`, so only running tasks are rerun after an executor failure.
"""
