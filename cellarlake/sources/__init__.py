"""Readers and writers: review lines, delimited files, landing records, catalog."""
