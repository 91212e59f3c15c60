"""Readers and writers for the lake zones."""
