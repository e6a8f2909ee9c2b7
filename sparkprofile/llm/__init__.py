"""Operators that turn a crawled corpus into training data for language models.

Each module holds one operator; :mod:`sparkprofile.llm.queries` applies them to
whole tables. Nothing else in the library imports this subpackage.
"""
