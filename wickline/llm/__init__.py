"""Operators that turn a raw text corpus into training data: filtering, deduplication, mixing and tokenizing.

Nothing else in the library depends on this subpackage.
"""
