"""Continuously maintained tables fed by Structured Streaming."""
