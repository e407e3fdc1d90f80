"""Operators for preparing large text corpora: scoring, de-duplication, search, mixing and packing."""
