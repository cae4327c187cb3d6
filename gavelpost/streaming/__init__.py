"""Structured Streaming jobs that evaluate reminders and update tables incrementally."""
