"""Readers and writers for input tables, feed files, scratch tables and the versioned store."""
