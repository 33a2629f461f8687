"""Intermediate views of each step in the daily run, for tracing a disputed figure.

Each view covers every run and uses the standard policy. Filter it to the contract in question.
"""
