"""Text preprocessing for LLM training: filtering, deduplication, mixing, tokenization and formatting.

Operators read only their documented input columns, so extra columns never collide with internal ones.
Operators that filter or upsample documents preserve the input schema. Null text is treated as empty.
Nothing else in the library depends on this package.
"""
