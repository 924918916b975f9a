"""Preparing text for training language models: filters, near copies, mixing, packing, tokens.

Each module holds one operator on DataFrames; ``queries`` applies them to stored tables. Nothing
outside this subpackage imports it.
"""
