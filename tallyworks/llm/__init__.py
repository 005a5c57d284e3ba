"""Operators that prepare text for LLM training. Nothing else in the library depends on them."""
