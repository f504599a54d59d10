"""Operators that prepare text corpora for language-model training.

Each module holds one operator: secret scans, quality rules, repeated-passage removal,
sharding, near-duplicate detection, license scans, toxicity scores, token counts, sequence
packing and benchmark decontamination. ``queries`` applies each of them to the tables of a
folder. Nothing outside this package imports it.
"""
