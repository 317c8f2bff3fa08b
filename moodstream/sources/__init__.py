"""Readers and writers: message topics, table folders, archives and CSV."""
