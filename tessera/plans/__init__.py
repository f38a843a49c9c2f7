"""Jobs and queries: read the input tables of a folder, run operators, write and commit results."""
