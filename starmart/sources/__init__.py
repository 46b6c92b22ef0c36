"""Readers for stored source tables and landed files."""
