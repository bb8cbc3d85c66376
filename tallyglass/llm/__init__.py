"""Operators that prepare training text for language models. Nothing else in the library depends on them.

A *corpus* is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that compare
documents first deduplicate by ``doc_id``; see ``corpus.deduplicate_documents``. Columns added by an operator
overwrite input columns with the same names.
"""
