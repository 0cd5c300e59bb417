"""Operators that turn a raw document corpus into language-model training data.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to whole tables of a data folder.  Nothing outside this package
imports it.
"""
