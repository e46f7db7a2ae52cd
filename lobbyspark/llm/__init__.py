"""Preparation of training text: filters, deduplication, chat formatting and tokenisation.

Each module holds one operator that takes DataFrames and returns a DataFrame.
``queries`` applies them to the tables of a data folder.  Nothing else in the
library imports this subpackage.
"""
