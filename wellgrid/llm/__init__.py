"""Operators that prepare a text corpus for training a language model.

This package builds on the library's general helpers. Nothing else in the library imports it.
"""
