"""Operators that turn a web crawl into training data for language models.

Every operator takes a DataFrame and the names of its input columns. Unless its docstring says
otherwise, it follows these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- An operator that adds columns returns one row per input row, including duplicates. It passes
  through the columns in `keep` (default: all), and its output columns overwrite any of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
- Intermediate results are checkpointed under `spark.checkpoint.dir`, so losing an executor only
  requires retrying the tasks it was running.

Import operators directly from their modules so that tasks load only what they use.
"""
