"""Spark pipeline for road accident data: Bronze, Silver and Gold layers, marts, analyses and quality reports."""

__version__ = "0.1.0"
