"""Operators for preparing language-model training data: text, vectors and corpus layout."""
