"""Analysis operators over the store tables."""
