"""Readers and writers for input files, outputs and stored tables."""
