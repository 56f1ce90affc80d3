"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator: language identification, document
fingerprints, host trust for URL filtering, web archives, SentencePiece
encoding, dialogue perspectives, vector and text near-duplicates, toxicity,
sequence packing, repeated passages, Merkle manifests and the alignment of
tokenizers. :mod:`growthlens.llm.jobs` applies them to whole tables.
"""
