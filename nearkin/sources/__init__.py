"""Readers and writers for text files and persisted tables."""
