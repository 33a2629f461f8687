"""Readers for the lender's tables and files, and writers for the results."""
