"""Readers and writers: files, the catalog and streams."""
