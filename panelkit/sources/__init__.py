"""Readers and writers: the project's tables, saved response pages and the layer store."""
