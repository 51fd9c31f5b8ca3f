"""Corpus operators: preparing text, conversations and vectors as training data."""
