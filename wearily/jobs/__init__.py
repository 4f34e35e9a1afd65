"""Batch jobs that write tables, replies and topics, and are safe to rerun."""
