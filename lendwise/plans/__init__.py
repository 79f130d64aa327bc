"""Plans of the lendwise library."""
