"""Operators for preparing text as language-model training data.

Each module holds one operator with a general interface over a table of
documents (or web pages); ``jobs`` applies them to whole tables with the
settings used in production. Nothing else in the package depends on this one.
"""
