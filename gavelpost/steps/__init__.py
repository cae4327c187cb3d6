"""Standalone steps of the reminder jobs, for debugging where an invoice or bidder is filtered out.

Each step applies the operator of the same name to the full tables and writes nothing.
"""
