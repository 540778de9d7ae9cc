"""Operators that turn crawled pages and raw text into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Operators that add columns return one row per input row, including duplicates. An added column
  overwrites an input column of the same name; all other columns pass through.
- An empty input produces an empty result with the same output schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
