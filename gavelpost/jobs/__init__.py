"""Batch jobs that write outboxes, audit logs, cursors and maintained tables."""
