"""Restartable batch jobs. Each reads its input, writes to the given directories and reports its results."""
