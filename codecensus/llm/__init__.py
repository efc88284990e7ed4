"""Operators for preparing large text corpora: classifying, filtering, deduplicating, scoring and tokenizing."""
