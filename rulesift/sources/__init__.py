"""Readers and writers for TSV, report tables, rule tables, versioned state and scratch space."""
