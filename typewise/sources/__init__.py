"""Readers and writers for the author, profile, status, lexicon and model tables."""
