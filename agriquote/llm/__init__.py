"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own parameters; ``jobs`` applies
them to a folder of tables. Texts are read whole. Words are maximal runs of
bytes other than space and tab to carriage return.
"""
