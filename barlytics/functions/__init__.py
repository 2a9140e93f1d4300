"""Reusable helpers for building Column expressions."""
