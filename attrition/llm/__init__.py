"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface. ``jobs`` binds
them to the tables in a folder. The rest of the library never imports this
subpackage.
"""
