"""Persistent tables maintained from the daily extracts."""
