"""Batch jobs that build tables, validate them and publish them to a data layer."""
