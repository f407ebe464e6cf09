"""Readers and writers for source tables, interaction files, profile directories and versioned outputs."""
