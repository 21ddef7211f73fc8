"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing and encoding.

Every operator takes a DataFrame and the names of its input columns. Other columns are ignored, so
their names cannot collide with the operator's internal columns. Nothing else in the library depends
on this package.
"""
