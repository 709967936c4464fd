"""Runnable reports: each takes a Spark session and a folder of store tables."""
