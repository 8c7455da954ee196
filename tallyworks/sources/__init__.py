"""Readers and writers for input tables, stored tables, result sets, CSV, databases and HTTP."""
