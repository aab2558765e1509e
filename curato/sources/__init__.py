"""Readers of raw and refined batches, and writers of curated layouts."""
