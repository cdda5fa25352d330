"""I/O for source tables, the versioned warehouse, standalone files and databases."""
