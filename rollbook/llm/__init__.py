"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and the job that applies it to
the tables of a folder. ``textbytes`` has the vectorised text helpers they share, ``scratch`` the
intermediate tables.
"""
