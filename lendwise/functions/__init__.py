"""Functions of the lendwise library."""
