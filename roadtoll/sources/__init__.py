"""Readers for input tables and source data, and storage for the layers built from them."""
