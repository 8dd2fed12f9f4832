"""Operators for preparing language-model training text at scale.

Each module holds one operator with its own general interface, and the query
that applies it to the standard tables.
"""
