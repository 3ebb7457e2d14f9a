"""Operators for preparing large text corpora: filtering, de-duplication, mixing, packing and search."""
