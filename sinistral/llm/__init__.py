"""Operators that prepare text corpora, web addresses and embeddings for model training."""
