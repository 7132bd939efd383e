"""Operators that prepare text corpora for language-model training, and their queries.

Each module holds one operator with a general DataFrame interface; ``queries`` binds the operators
to the tables of a folder. Nothing else in the library depends on this subpackage.
"""
