"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``):
quality rules and a learned quality score, near-duplicate groups, benchmark
decontamination, personal data, secrets, licences, toxicity, sequence packing, sharding,
fill-in-the-middle samples, mixing of sources and a Merkle manifest.  ``queries`` applies them to the tables of a lake folder.
"""
