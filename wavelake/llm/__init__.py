"""Operators that turn crawled text into training data for language models.

Each module holds one operator; ``queries`` applies them to whole tables.  Python code
runs in Arrow batches on the executors, so the package must be importable there
(``--py-files`` or an installed wheel).
"""
