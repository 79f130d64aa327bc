"""Operators of the lendwise library."""
