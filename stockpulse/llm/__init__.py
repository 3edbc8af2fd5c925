"""Operators that prepare text and web records as training data for language models."""
