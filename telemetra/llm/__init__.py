"""Preparing text corpora for language-model training.

Each module holds one operator: quality rules, benchmark decontamination, line
de-duplication, sharding, licence scans, sequence packing, language-model
scoring, secret scans, token counts, near-duplicate removal, vector search, repeated
passages and conversation repair.
"""
