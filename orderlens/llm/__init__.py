"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

Operators take and return DataFrames. They select only the columns they need, so extra input columns never
collide with internal ones. Null text is treated as empty, and text is never truncated. Rows that share a
``doc_id`` are assumed to be copies of the same document.
"""
