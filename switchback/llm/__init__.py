"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them.

All operators follow these conventions:

- Null text is treated as an empty string, and texts are processed without truncation.
- Every input row gets a result, including duplicates and rows with a null id. Empty input produces empty output.
- Output columns overwrite input columns of the same name. All other input columns are preserved, regardless of name.
- Intermediate tables are written to the shared `spark.checkpoint.dir` directory, so jobs tolerate executor loss.
"""
