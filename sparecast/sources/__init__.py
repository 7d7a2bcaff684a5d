"""Readers and writers for ERP extracts, delimited text, databases, stored tables and snapshots."""
