"""Operators that turn crawled pages, documents and conversations into language-model training data.

All operators share these conventions:

- Null text is treated as an empty string, and an empty input table produces an empty result.
- Each input row is evaluated independently, so duplicate rows produce duplicate results.
- Operators that add columns preserve the existing ones, but overwrite any input column that has
  the same name as an output column.
"""
