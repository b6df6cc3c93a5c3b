"""Operators that prepare text for training language models.

Each module holds one operator with its own interface; ``queries`` applies them with
production settings to the tables of a folder. Nothing else in the library imports this
subpackage.
"""
