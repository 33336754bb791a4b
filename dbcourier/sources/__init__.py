"""Readers for source tables, catalogs and file streams."""
