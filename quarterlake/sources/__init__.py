"""Readers and writers: stored tables, archives, listing pages and file outputs."""
