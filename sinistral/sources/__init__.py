"""Readers: staged tables, the operator registry, directory listings and raw archive members."""
