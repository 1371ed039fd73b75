"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame and return it with additional columns. Output columns overwrite input columns
of the same name; all others pass through unchanged. Null text is treated as an empty string.
"""
