"""Corpus operators for preparing training data: cleaning, scoring, deduplicating, mixing and encoding text."""
