"""Readers for landing files, line tables and partitioned tables."""
