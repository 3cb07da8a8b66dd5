"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder. The operators take DataFrames and
column names, ignore other columns, treat a null text as an empty one, and
write intermediate tables to the cluster's shared checkpoint folder.
"""
