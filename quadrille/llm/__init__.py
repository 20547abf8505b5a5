"""Prepare a text corpus for language-model training: filter, deduplicate, mix, tokenize, pack.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""
