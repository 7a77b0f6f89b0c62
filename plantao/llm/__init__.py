"""Operators and queries that prepare web-scale text for language-model training."""
