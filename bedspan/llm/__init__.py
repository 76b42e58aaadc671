"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take and return DataFrames. Document tables require `doc_id` and `text`; additional
columns never interfere with an operator, regardless of their names. Nothing else in the library
imports this subpackage.
"""
