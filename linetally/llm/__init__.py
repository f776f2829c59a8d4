"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and a ``run_``
function that applies it to the tables of a folder. Nothing else in the
package imports this subpackage.
"""
