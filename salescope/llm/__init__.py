"""Preparing text corpora for language-model training.

Each module holds one job over a table of documents (``doc_id``, ``text`` and any other columns):
quality rules, line, near-duplicate, suffix and substring dedup, benchmark decontamination, secret
scans, token counts, best-fit packing and sharding. Nothing else in the library imports this
package.
"""
