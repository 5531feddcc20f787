"""Operators that turn a corpus of raw documents into language-model training data."""
