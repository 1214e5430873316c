"""Operators that turn a web-scale text corpus into training data for language models.

Each module holds one operator with a general interface; `jobs` applies them to whole
tables. Nothing outside this package imports it.
"""
