"""Preparation of text corpora for model training: scans, fingerprints, de-duplication, scoring, packing, archives."""
