"""Operators that turn crawled text and chat logs into training data.

Each module holds one operator on DataFrames; ``queries`` applies them to whole
tables. Nothing else in the library imports this subpackage.
"""
