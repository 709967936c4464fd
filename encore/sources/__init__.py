"""Readers for the store tables."""
