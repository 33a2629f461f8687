"""Ingest branch uploads and report which files need to be resent."""
