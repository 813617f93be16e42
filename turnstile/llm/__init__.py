"""Operators for preparing text corpora: main-text extraction, classifiers,
cleaning rules, near-duplicate linking, decontamination, license scans, token
counts, language-model scores and packing.

Each operator takes a DataFrame and returns one; ``queries`` applies them to
whole tables of a folder.
"""
