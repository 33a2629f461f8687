"""Tests for duebook. All loans, payments and files that they create are synthetic."""
