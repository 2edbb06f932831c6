"""Operators for preparing text corpora: quality, duplicates, leaks, mixing, shards and more.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to the tables of a folder with production parameters.
"""
