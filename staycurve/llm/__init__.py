"""Operators that turn a raw text corpus into training data for a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite input
columns of the same name and preserve all others. Nothing else in the library imports this
package.
"""
