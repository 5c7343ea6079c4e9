"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``words`` and ``storage`` hold what they share. Nothing
else in the library depends on this subpackage.
"""
