"""Readers and writers for input tables, CSV files, workbooks, versioned layers and keyed tables."""
