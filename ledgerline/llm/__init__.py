"""Operators that prepare language-model training data, and the jobs that apply them."""
