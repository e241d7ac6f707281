"""Preparing text corpora for training language models: filtering, de-duplication, mixing and packing.

Nothing else in the library imports this subpackage.
"""
