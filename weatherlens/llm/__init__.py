"""Operators for preparing language-model training text: scoring, de-duplication, tokens, packing."""
