"""Readers for the input tables and the landed bronze files."""
