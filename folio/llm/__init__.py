"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or web pages: quality rules
and a quality classifier, near-duplicate, repeated-passage and repeated-string removal,
benchmark decontamination, secret and personal-data detection, main-text extraction,
sequence packing, fill-in-the-middle texts, exact vector search and a dataset's Merkle
manifest. ``reports`` applies each of them to a folder of tables.
"""
