"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, at its
end, the report that applies it to a whole table of a folder. Nothing else
in the library imports this subpackage.
"""
