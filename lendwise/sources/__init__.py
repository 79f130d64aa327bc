"""Sources of the lendwise library."""
