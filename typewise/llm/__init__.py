"""Operators that prepare training data for language models from large text tables."""
