"""Readers for the input tables and for directory trees of landed files."""
