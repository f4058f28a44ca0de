"""Preparation of language-model training text: scans, scores, near-duplicate
removal, decontamination, formatting and packing of document tables."""
