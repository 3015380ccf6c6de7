"""Operators for preparing text corpora: filtering, matching, packing, archiving and search."""
