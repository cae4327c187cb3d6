"""Predictive models for prioritising reminders and choosing their timing and content."""
