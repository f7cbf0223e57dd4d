"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this package. Its operators select only the columns they
need, so extra input columns never cause name collisions. Empty input produces empty output.
Operators that compare or combine rows drop rows with a null id.
"""
