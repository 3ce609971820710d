"""Operators that prepare web-scale text for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder
of tables. Nothing else in the package imports this subpackage.
"""
