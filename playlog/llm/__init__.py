"""Operators that prepare text, pages, conversations and embeddings for
training language models."""
