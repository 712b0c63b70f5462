"""I/O for input tables, CSV exports, stored results, the run log and scratch space."""
