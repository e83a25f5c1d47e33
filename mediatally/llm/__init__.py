"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Per-document operators add columns to their input,
overwriting existing columns with the same name. Cross-document operators read only those two columns and return a
separate DataFrame. Embeddings are rows keyed by ``vec_id``, and ``vectors.quantise`` prepares them for clustering and
compression.

Nothing else in the library depends on this package.
"""
