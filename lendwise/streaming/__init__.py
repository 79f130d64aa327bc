"""Streaming of the lendwise library."""
