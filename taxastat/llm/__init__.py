"""Operators that clean, filter, deduplicate and mix text for language-model training."""
