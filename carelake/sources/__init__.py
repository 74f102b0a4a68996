"""Readers of landing extracts."""
