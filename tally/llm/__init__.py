"""Operators that prepare web-scale text for language-model training.

Each module holds one operator on DataFrames; :mod:`tally.llm.queries` applies
them with production settings to a folder of tables.
"""
