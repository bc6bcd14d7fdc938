"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with the columns ``doc_id`` and ``text``. Row-wise operators add their
results as columns, replacing any existing columns of the same name, and do not shuffle text.
All other operators return narrow tables keyed by ``doc_id``.

Nothing else in the library imports this subpackage.
"""
