"""Reusable DataFrame transformations. The current time is always passed as an argument."""
