"""Operators for preparing language-model training data: filtering, de-duplication, scoring, mixing and search."""
