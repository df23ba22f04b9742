"""Preparation of language-model training corpora as Spark jobs.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``source``, any further columns) or a table named in its
docstring, and ends with the job that applies the operator to a folder of
tables.
"""
