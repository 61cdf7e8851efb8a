"""Readers for the charity's source tables and writers for job outputs."""
