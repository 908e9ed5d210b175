"""Operators for preparing language-model training text: de-duplication, filtering, mixing, search and token files."""
