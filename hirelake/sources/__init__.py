"""I/O for input tables, bronze directories, persisted tables and scratch space."""
